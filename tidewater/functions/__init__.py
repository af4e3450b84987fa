"""Column expressions shared by the jobs; all of them run inside the JVM."""

from tidewater.functions.decode import (
    epoch_seconds_to_timestamp,
    lenient_integer,
    split_tokens,
    token,
    utf8,
)
from tidewater.functions.flags import ever, latch, toggle
from tidewater.functions.json import json_integer, json_number, json_object, json_text
from tidewater.functions.time import epoch_micros, floor_div, millis_to_timestamp

__all__ = [
    "epoch_micros",
    "epoch_seconds_to_timestamp",
    "ever",
    "floor_div",
    "json_integer",
    "json_number",
    "json_object",
    "json_text",
    "latch",
    "lenient_integer",
    "millis_to_timestamp",
    "split_tokens",
    "toggle",
    "token",
    "utf8",
]
