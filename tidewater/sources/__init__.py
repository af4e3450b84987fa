"""Where data comes from: table loaders, record schemas, topics and event-log folders."""

from tidewater.sources.eventlogs import read_event_logs
from tidewater.sources.tables import read_table, stream_table
from tidewater.sources.topics import BROKER_RECORD_SCHEMA, read_topic, read_topic_dump

__all__ = ["BROKER_RECORD_SCHEMA", "read_event_logs", "read_table", "read_topic", "read_topic_dump", "stream_table"]
