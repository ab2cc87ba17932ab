"""Cluster tables on disk so that Parquet data skipping can serve the role of a database index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.joins import lookup_join
from innkeep.schema import TABLES
from innkeep.sources.tables import Change, Source, Target, open_store

# The most common filter column for each table.
CLUSTER_COLUMNS = {"reservation": "arrival", "person": "contact_number"}


def cluster_by(df: DataFrame, column: str, unique_key: str) -> DataFrame:
    """Range-partition and sort so that each file and row group covers a narrow range of `column`.

    Scans can then skip data using Parquet statistics. `unique_key` spreads a skewed value, such as
    a placeholder phone number, across several files.
    """
    return df.repartitionByRange(column, unique_key).sortWithinPartitions(
        column, unique_key
    )


def clustered_layout(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    after: date = date(2023, 7, 1),
    prefix: str = "+420",
) -> DataFrame:
    """Publish `reservation` clustered by arrival and `person` by phone number, then query them.

    Returns reservations arriving later than `after` for persons whose phone number starts with
    `prefix`, read from the clustered tables. Other jobs on `target` also benefit from the layout.
    """
    store = open_store(spark, source, target)
    clustered_tables = {
        name: cluster_by(store[name], column, TABLES[name].id)
        for name, column in CLUSTER_COLUMNS.items()
    }
    store.publish(Change(replace=clustered_tables))
    reservations = store["reservation"].filter(F.col("arrival") > after)
    reservations = reservations.select("reservation_id", "customer_id", "arrival")
    contacts = store["person"].filter(F.col("contact_number").startswith(prefix))
    contacts = contacts.select(
        F.col("person_id").alias("customer_id"), "contact_number"
    )
    return lookup_join(reservations, contacts, "customer_id", "inner").select(
        *reservations.columns, "contact_number"
    )
