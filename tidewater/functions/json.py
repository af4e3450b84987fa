"""Typed access to members of JSON text, without failing on bad input.

Text is parsed once into a variant.  A member counts only when it has the JSON
type asked for: ``105`` and ``200.0`` are numbers, ``"12.50"`` is text and so
not a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variant type names of JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


#: Setting under which an object may repeat a member.
LAST_OF_REPEATED = "spark.sql.variant.allowDuplicateKeys"


def json_object(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON object, else null.

    Invalid or truncated text, arrays, scalars, several objects in a row and text with
    trailing content after the closing brace give null.  Of a repeated member the last one
    counts, if the session says so (:data:`LAST_OF_REPEATED`); else such an object gives null.
    """
    return _only_object(text, _parsed(text))


def _parsed(text: Column) -> Column:
    """The text parsed as the first element of an array that ends with a mark, which trailing content would displace."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def _only_object(text: Column, parsed: Column) -> Column:
    marked = (F.try_variant_get(parsed, "$[1]", "string") == "end") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"^\s*\{") & marked, F.try_variant_get(parsed, "$[0]", "variant"))


def with_json_object(df: DataFrame, text: Column, alias: str) -> DataFrame:
    """Add column ``alias`` = :func:`json_object` of ``text``, parsed once per row.

    The parse and the check run inside one-row generators: the optimizer can neither copy
    them into each later filter and projection that reads ``alias`` nor push those filters
    beneath them, so every row is parsed exactly once.  Of a repeated member the last one
    counts; the setting for this is turned on in the session, as it is read when the query runs.
    """
    df.sparkSession.conf.set(LAST_OF_REPEATED, "true")
    parsed = df.select("*", F.inline(F.array(F.struct(_parsed(text).alias("_parsed")))))
    return parsed.select("*", F.inline(F.array(F.struct(_only_object(text, F.col("_parsed")).alias(alias))))).drop("_parsed")


def _member_type(obj: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))


def json_integer(obj: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON integer within the long range, else null."""
    return F.when(_member_type(obj, path) == "BIGINT", F.try_variant_get(obj, path, "bigint"))


def json_number(obj: Column, path: str) -> Column:
    """The member at ``path`` as a double when it is a JSON number, else null."""
    t = _member_type(obj, path)
    is_number = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, path, "double"))


def json_text(obj: Column, path: str, type_name: str = "string") -> Column:
    """The member at ``path`` cast to ``type_name``; null when absent or not castable."""
    return F.try_variant_get(obj, path, type_name)
