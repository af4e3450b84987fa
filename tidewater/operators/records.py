"""Decoding broker records: delimited readings, customer registrations and JSON payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.decode import (
    epoch_seconds_to_timestamp,
    lenient_integer,
    split_tokens,
    token,
    utf8,
)
from tidewater.functions.json import json_integer, json_number, with_json_object


def parse_delimited(df: DataFrame, text_col: str, fields: list[tuple[str, str]], sep: str = ",") -> DataFrame:
    """Add one column per ``(name, type)`` in ``fields`` from the tokens of ``text_col``.

    Token *i* feeds field *i*.  A ``string`` field takes its token unchanged;
    numeric fields are read leniently (junk and overflow give null).  Extra
    tokens are ignored and missing ones are null.
    """
    tokens = split_tokens(F.col(text_col), sep)
    cols = []
    for i, (name, type_name) in enumerate(fields, start=1):
        raw = token(tokens, i)
        cols.append((raw if type_name == "string" else lenient_integer(raw, type_name)).alias(name))
    return df.select("*", *cols)


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Readings records (``value`` = ``id,v,second``) as ``id, v, second, event_time`` plus ``keep`` columns.

    ``id`` is the first token unchanged (no trimming: ``' a'`` and ``'a'`` are
    different meters); ``v`` is an int and ``second`` a long, both lenient;
    ``event_time`` is ``second`` as epoch seconds.
    """
    text = records.select(*keep, utf8("value").alias("_text"))
    parsed = parse_delimited(text, "_text", [("id", "string"), ("v", "int"), ("second", "bigint")])
    return parsed.select(*keep, "id", "v", "second", epoch_seconds_to_timestamp(F.col("second")).alias("event_time"))


def decode_registrations(messages: DataFrame) -> DataFrame:
    """Customer registrations: key and name as UTF-8 text exactly as sent, nulls kept."""
    return messages.select("partition", "offset", "timestamp", utf8("key").alias("key"), utf8("value").alias("name"))


def decode_payments(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Payment messages: key as text plus ``customer_id`` and ``total`` from the JSON value.

    ``customer_id`` counts only as a JSON integer and ``total`` only as a JSON
    number; text totals, nulls, missing members and bad JSON give null.
    """
    text = utf8("value")
    parsed = with_json_object(messages.select("partition", "offset", "timestamp", "key", text.alias("_text")), F.col("_text"), "_obj")
    obj = F.col("_obj")
    cols = [
        "partition",
        "offset",
        "timestamp",
        utf8("key").alias("key"),
        json_integer(obj, "$.customer_id").alias("customer_id"),
        json_number(obj, "$.total").alias("total"),
    ]
    if keep_value:
        cols += [F.col("_text").alias("value"), obj.isNotNull().alias("is_object")]
    return parsed.select(*cols)
