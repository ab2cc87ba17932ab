"""Parsing of desk entry payloads: flat JSON objects whose values are manually entered strings.

Spark's JSON parser and casts are lenient: they accept numbers for strings, single quotes,
surrounding whitespace and exponents. Each step therefore validates its input with a strict regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from innkeep.schema import DATE, TEXT, TIME, Field

# JSON grammar (RFC 8259) for an object of strings and nulls. The quantifiers are possessive,
# so a payload of any length is matched in one pass without backtracking.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_MEMBER_PATTERN = rf"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_MEMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_MEMBER_PATTERN})*+)?\}}{_WHITESPACE_PATTERN}\z"

_YMD_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_HMS_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = rf"\A{_YMD_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_YMD_PATTERN}(?: {_HMS_PATTERN})?\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def is_valid_payload() -> Column:
    """True where `payload` is a JSON object of strings and nulls. Never returns null."""
    return F.coalesce(F.col("payload").rlike(_FLAT_OBJECT_PATTERN), F.lit(False))


def with_parsed_payload(entries_df: DataFrame) -> DataFrame:
    """Add `members`, the parsed payload used by `names` and `get_field_text`; null if malformed."""
    members = F.when(is_valid_payload(), F.from_json("payload", "map<string,string>"))
    return entries_df.withColumn("members", members)


def names(key: str | Column) -> Column:
    """True where the payload contains `key`, even if its value is null."""
    return F.map_contains_key("members", key)


def get_field_text(key: str | Column) -> Column:
    """Return the payload's raw string for `key`. For duplicate keys, the last value is used."""
    position_from_end = F.array_position(F.reverse(F.map_keys("members")), key).cast(
        "int"
    )
    return F.get(F.reverse(F.map_values("members")), position_from_end - 1)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a raw string to `data_type`; null if it is empty, malformed or overflows the type.

    Numbers are rounded to integers, with ties rounded away from zero.
    """
    if data_type == TEXT:
        return F.when(text != "", text)
    if data_type == DATE:
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))
    if data_type == TIME:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))
    return F.when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38,0)").try_cast(data_type)
    )


def get_default_value(field: Field) -> Column:
    """Return the default value used when an insert payload omits the column."""
    if field.default and field.default.log_column:
        return F.col(field.default.log_column)
    return F.lit(field.default.value if field.default else None).cast(field.type)
