"""Jobs over the shared ``events`` table (clicks, views, purchases by user)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join
from tidewater.sources.tables import read_table


def click_then_purchase_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that followed a click of the same user within one day (both bounds inclusive)."""
    events = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type")
    clicks = events.where(F.col("event_type") == F.lit("click")).select(
        F.col("event_id").alias("click_event_id"), F.col("ts").alias("click_ts"), "user_id"
    )
    purchases = events.where(F.col("event_type") == F.lit("purchase")).select(
        F.col("event_id").alias("purchase_event_id"), F.col("ts").alias("purchase_ts"), F.col("user_id").alias("_buyer")
    )
    pairs = interval_join(clicks, purchases, "user_id", "_buyer", "click_ts", "purchase_ts", 0, 86_400)
    return pairs.select("click_event_id", "click_ts", "user_id", "purchase_event_id", "purchase_ts")


CLICK_THEN_PURCHASE_SQL = """
SELECT c.event_id AS click_event_id, c.ts AS click_ts, c.user_id,
       p.event_id AS purchase_event_id, p.ts AS purchase_ts
FROM events c JOIN events p
  ON c.user_id = p.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 1 DAY
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""
