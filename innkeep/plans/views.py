"""Common views over the base tables, shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.joins import lookup_join
from innkeep.schema import Table
from innkeep.sources.tables import Tables


def guests(tables: Tables) -> DataFrame:
    """Return customers who have a person record, with the columns of both tables."""
    person = tables["person"].withColumnRenamed("person_id", "customer_id")
    return tables["hotel_customer"].join(person, "customer_id")


def orders(tables: Tables, how: str = "inner") -> DataFrame:
    """Join distinct service orders to their service; `how="left"` keeps unmatched orders."""
    services = tables["hotel_service"].withColumnRenamed("name", "service_name")
    return lookup_join(
        tables["service_customer"].distinct(), services, "service_id", how
    )


def get_booked_rooms(tables: Tables, condition: Column) -> DataFrame:
    """Join distinct reservation-room links to the reservations matching `condition`."""
    links = tables["reservation_room"]
    stays = tables["reservation"].filter(condition)
    return lookup_join(links.distinct(), stays, "reservation_id", "inner", like=links)


def get_room_stays(tables: Tables, condition: Column) -> DataFrame:
    """Return the dates of reservations matching `condition`, by `room_number`.

    Duplicate links may produce duplicate rows. This saves a shuffle for callers that tolerate them.
    """
    links = tables["reservation_room"].withColumnRenamed("room_id", "room_number")
    stays = (
        tables["reservation"]
        .filter(condition)
        .select("reservation_id", "arrival", "departure")
    )
    return lookup_join(links, stays, "reservation_id", "inner", drop_copies=True)


def get_key_columns(table: Table) -> list[Column]:
    """Return columns that identify a row across tables. `key2` is null except for link tables."""
    return [
        F.lit(table.name).alias("table_name"),
        F.col(table.id).alias("key1"),
        (F.col(table.key[1]) if table.is_link else F.lit(None).cast("bigint")).alias(
            "key2"
        ),
    ]
