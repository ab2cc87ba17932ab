"""Ad hoc Spark SQL queries over the hotel's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.plans.billing.balances import register_balance_function
from innkeep.schema import SCHEMAS
from innkeep.sources.tables import Source, Store, open_tables

VIEW_ALIASES = {"customer": "hotel_customer", "service": "hotel_service"}


def register_tables(spark: SparkSession, source: Source) -> None:
    """Register every table in `source`, including published reports, as a temporary view.

    Also registers the views in VIEW_ALIASES and the SQL function `customer_balance(id)`.
    """
    tables = open_tables(spark, source)
    table_names = tables
    if isinstance(tables, Store):
        table_names = {*filter(tables.has, SCHEMAS), *tables.published}
    for view_name, table_name in (
        {name: name for name in table_names} | VIEW_ALIASES
    ).items():
        tables[table_name].createOrReplaceTempView(view_name)
    register_balance_function(spark, tables)


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in `source`."""
    register_tables(spark, source)
    return spark.sql(statement)
