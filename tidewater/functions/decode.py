"""Lenient decoding of delimited text records.

Broker payloads are bytes holding ``id,v,second``.  Bad input must not fail a
job: a missing token is null, junk is null, and numbers are read the way a
non-strict cast reads them (sign, digits, a fraction that is cut off).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text accepted as an integer: optional sign, ASCII digits, optional ".digits" fraction, blanks and control signs around it.
INTEGER_TEXT = r"^[\x00-\x20]*[+-]?[0-9]+(\.[0-9]+)?[\x00-\x20]*\z"
#: The sign and whole part of such text; the fraction is dropped (truncation toward zero).
INTEGER_WHOLE_PART = r"^[\x00-\x20]*([+-]?[0-9]+)"

#: Largest magnitude of epoch seconds a Spark timestamp (microseconds in a long) can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c: Column | str) -> Column:
    """Bytes (or text) as UTF-8 text, unchanged; null stays null."""
    return _col(c).cast("string")


def split_tokens(text: Column | str, sep: str = ",") -> Column:
    """Split text on a literal separator (no quoting); null text gives null."""
    return F.split(_col(text), _regex_literal(sep))


def token(tokens: Column, position: int) -> Column:
    """The 1-based ``position``-th token, or null when the record is shorter."""
    return F.get(tokens, position - 1)


def lenient_integer(text: Column | str, type_name: str = "int") -> Column:
    """Read trimmed text as an integer of ``type_name``; junk and overflow give null.

    ``'1.9'`` is 1, ``'-3.7'`` is -3, ``'+7'`` is 7.  Exponents, hex, ``NaN``,
    non-ASCII digits and empty text are null, as is any value outside the type.
    """
    t = _col(text)
    whole = F.regexp_extract(t, INTEGER_WHOLE_PART, 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast(type_name))


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Whole epoch seconds as a timestamp; null when null or beyond the timestamp range."""
    s = _col(seconds)
    return F.when(s.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(s))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
