"""Maintain the reserved flag, set when a room is first linked to a reservation and never reset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.joins import lookup_join, with_exists_flag
from innkeep.operators.skew import materialize_if_large
from innkeep.sources.log import is_entry
from innkeep.sources.tables import Change, Source, Target, Upsert, open_store


def is_room_reserved() -> Column:
    """Return a null-safe predicate that is true where `is_reserved` is 1."""
    return F.col("is_reserved").eqNullSafe(1)


def with_reserved_flags(rooms: DataFrame, linked_rooms: DataFrame) -> DataFrame:
    """Return all rooms, setting the reserved flag on those whose `room_number` is in `linked_rooms`."""
    joined_df = with_exists_flag(
        rooms, linked_rooms.select("room_number").distinct(), "is_linked"
    )
    reserved_flag = F.when(F.col("is_linked"), 1).otherwise(F.col("is_reserved"))
    return joined_df.withColumn("is_reserved", reserved_flag).select(*rooms.columns)


def build_reserved_flag_change(rooms: DataFrame, linked_rooms: DataFrame) -> Change:
    """Build an upsert that sets the reserved flag on linked rooms that are not already flagged."""
    room_numbers = linked_rooms.select("room_number").distinct()
    rooms_to_flag = rooms.filter(~is_room_reserved()).join(
        room_numbers, "room_number", "left_semi"
    )
    flagged_rooms = rooms_to_flag.withColumn("is_reserved", F.lit(1))
    return Change(
        upsert={"room": Upsert(materialize_if_large(flagged_rooms), ["room_number"])}
    )


def mark_rooms_reserved(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Flag every room that has a stored or newly logged link to an existing reservation.

    This backfills missing flags, which matters because an unflagged room cannot be booked.
    Publishes `room`, and returns each room's flag before (`was_reserved`) and after.
    """
    store = open_store(spark, source, target)
    original_rooms = store["room"]
    link_inserts = store["desk_log"].filter(is_entry("insert", "reservation_room"))
    links = store["reservation_room"].withColumnRenamed("room_id", "room_number")
    links = links.unionByName(link_inserts.select("reservation_id", "room_number"))
    unflagged_rooms = original_rooms.filter(~is_room_reserved()).select("room_number")
    candidate_links = lookup_join(
        links, unflagged_rooms, "room_number", "left_semi", drop_copies=True
    )
    reservation_ids = store["reservation"].select("reservation_id")
    valid_links = lookup_join(
        materialize_if_large(candidate_links.distinct()),
        reservation_ids,
        "reservation_id",
        "left_semi",
    )
    store.publish(build_reserved_flag_change(original_rooms, valid_links))
    return original_rooms.select(
        "room_number", F.col("is_reserved").alias("was_reserved")
    ).join(store["room"].select("room_number", "is_reserved"), "room_number")
