"""Field-level reports on type conversion and default values in desk log payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.functions.text import empty_as_null
from innkeep.schema import DATE, ID, INT, MONEY, TABLES, TEXT, TIME, Field
from innkeep.sources.log import entries, is_entry
from innkeep.sources.tables import Source, open_tables


def _explode_payload_fields(
    log: DataFrame,
    verb_filter: Column,
    wanted: Callable[[Field], bool],
    detail: Callable[[Field], Column],
) -> DataFrame:
    """Explode each entry with a valid payload into one row per `wanted` column of its entity.

    Each row includes the column's `detail`. `raw_text` is the payload value for `column_name`, and
    `named` indicates whether the payload contains that key.
    """
    field_array, entities = F.lit(None), []
    for table in TABLES.values():
        fields = [
            F.struct(
                F.lit(field.name).alias("column_name"), detail(field).alias("detail")
            )
            for field in table.payload_fields
            if wanted(field)
        ]
        if fields:
            entities.append(table.name)
            field_array = F.when(
                F.col("entity") == table.name, F.array(*fields)
            ).otherwise(field_array)
    entry_filter = (
        verb_filter & F.col("entity").isin(entities) & payload.is_valid_payload()
    )
    parsed = payload.with_parsed_payload(
        entries(log, entry_filter, ["entity", "entered_at", "payload"])
    )
    column = F.col("column_name")
    return parsed.select(
        "entry_id", "entity", "members", F.inline(field_array)
    ).withColumns(
        {"named": payload.names(column), "raw_text": payload.get_field_text(column)}
    )


def typed_log_values(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each number, date and time in an insert or update to its declared type.

    `state` is `missing` for null or empty text, `unreadable` for text that is malformed or does not
    fit the type, and `ok` otherwise. The column's other constraints are not checked.
    """
    values = _explode_payload_fields(
        open_tables(spark, source)["desk_log"],
        is_entry("insert") | is_entry("update"),
        wanted=lambda field: field.type != TEXT,
        detail=lambda field: F.lit(field.type.simpleString()),
    ).filter("named")
    text = F.col("raw_text")

    def parse_and_cast(*dtypes, to) -> Column:
        return F.coalesce(
            *(
                F.when(
                    F.col("detail") == dtype.simpleString(),
                    payload.parse_value(text, dtype).cast(to),
                )
                for dtype in dtypes
            )
        )

    typed_cols = {
        "number_value": parse_and_cast(INT, ID, MONEY, to=ID),
        "time_value": parse_and_cast(DATE, TIME, to=TIME),
    }
    state = (
        F.when(empty_as_null(text).isNull(), "missing")
        .when(
            F.col("number_value").isNull() & F.col("time_value").isNull(), "unreadable"
        )
        .otherwise("ok")
    )
    return values.withColumns(typed_cols).select(
        "entry_id", "column_name", "raw_text", state.alias("state"), *typed_cols
    )


def column_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value that each insert assigns to each column that has a default.

    The default applies only if the payload omits the column; an explicit null stays null.
    """

    def format_default(field: Field) -> Column:
        text = payload.get_default_value(field).cast("string")
        return F.substring_index(text, ".", 1) if field.type == TIME else text

    values = _explode_payload_fields(
        open_tables(spark, source)["desk_log"],
        is_entry("insert"),
        wanted=lambda field: field.default is not None,
        detail=format_default,
    )
    value = F.when(F.col("named"), empty_as_null(F.col("raw_text"))).otherwise(
        F.col("detail")
    )
    return values.select(
        "entry_id",
        "entity",
        "column_name",
        (~F.col("named")).alias("defaulted"),
        value.alias("value_text"),
    )
