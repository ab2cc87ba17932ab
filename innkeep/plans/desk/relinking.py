"""Update link table keys: move an order to another service or customer, or a stay to another room.

Entries are applied sequentially, so a link can move several times and reuse a key just released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators import outcomes
from innkeep.operators.components import connected_components
from innkeep.operators.frames import empty_dataframe
from innkeep.operators.joins import lookup_join, with_exists_flag
from innkeep.operators.moves import (
    apply_moves,
    build_link_history,
    build_link_lineage,
    trace_move_origins,
)
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk.flags import build_reserved_flag_change
from innkeep.plans.desk.steps import SCRIPT_PREFIX, Step, run_steps
from innkeep.schema import TABLES
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Store, Tables, Target

# Lineage tables track the original key of each moved link. Later incremental runs extend them.
_ORDER_STRUCT_TYPE = "struct<service_id: bigint, customer_id: bigint>"
_LINEAGE_SCHEMAS = {
    "moved_links": "reservation_id bigint, room_id bigint, original_room_id bigint, moves bigint",
    "moved_orders": f"item {_ORDER_STRUCT_TYPE}, original {_ORDER_STRUCT_TYPE}",
}


def decide_moves(links: DataFrame, moves: DataFrame) -> DataFrame:
    """Assign final outcomes to moves (see `apply_moves`) whose foreign keys have been checked.

    Moving a nonexistent link affects no rows, so `not_found` takes precedence over other errors.
    """
    results = apply_moves(
        links,
        materialize_if_large(moves.withColumn("allowed", outcomes.is_undecided())),
    )
    is_found = F.col("found")
    results = results.withColumns(
        {name: F.when(is_found, F.col(name)) for name in ("outcome", "reason")}
    )
    results = outcomes.refuse_taken(
        outcomes.refuse_absent(results, ~is_found), ~F.col("applied")
    )
    return outcomes.accept_remaining(results)


def decide_order_changes(
    tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate service changes on orders and return the decisions and the updated orders."""
    orders = tables["service_customer"].selectExpr(
        "customer_id AS owner", "service_id AS item"
    )
    orders = orders.distinct()
    requests = entries.selectExpr(
        "entry_id",
        "service_id AS item",
        "person_id AS customer_id",
        "new_service_id AS service_id",
    )
    moves = outcomes.check_foreign_keys(
        outcomes.init_outcomes(requests), TABLES["service_customer"], tables
    )
    moves = moves.withColumnsRenamed({"customer_id": "owner", "service_id": "new_item"})
    results = decide_moves(orders, moves.withColumn("adds", F.lit(False)))

    # A service change replaces one order with another, so the customer's order count is constant.
    order_counts = orders.groupBy("owner").agg(F.count("*").alias("orders"))
    decisions = lookup_join(results, order_counts, "owner").select(
        "entry_id", "outcome", "reason", coalesce_zero("orders").alias("orders_after")
    )
    current_orders = build_link_history(orders, results).filter(F.col("ended").isNull())
    current_orders = current_orders.selectExpr(
        "item AS service_id", "owner AS customer_id"
    )
    return decisions, Change(replace={"service_customer": current_orders})


def decide_room_moves(tables: Store, entries: DataFrame) -> tuple[DataFrame, Change]:
    """Validate room moves and return the decisions and the updated links and reserved flags."""
    links = tables["reservation_room"].selectExpr(
        "reservation_id AS owner", "room_id AS item"
    )
    links = links.distinct()
    moves = entries.selectExpr(
        "entry_id",
        "reservation_id AS owner",
        "room_number AS item",
        "new_room_number AS new_item",
        "false AS adds",
    )
    moves = with_exists_flag(
        moves, tables["room"].selectExpr("room_number AS new_item"), "has_room"
    )
    missing_room_reason = F.when(~F.col("has_room"), "room_id: not in room")
    results = decide_moves(
        links,
        outcomes.reject(
            outcomes.init_outcomes(moves), "missing_parent", missing_room_reason
        ),
    )

    current_links = build_link_history(links, results).filter(F.col("ended").isNull())
    key = TABLES["reservation_room"].key
    previous_lineage = _read_lineage(tables, "moved_links")
    new_lineage = materialize_if_large(build_link_lineage(results))
    new_lineage = new_lineage.toDF(
        "reservation_id", "new_room_id", "room_id", "new_moves"
    )
    merged_lineage = previous_lineage.join(new_lineage, key, "full").select(
        "reservation_id",
        F.coalesce("new_room_id", "room_id").alias("room_id"),
        F.coalesce("original_room_id", "room_id").alias("original_room_id"),
        (coalesce_zero("moves") + coalesce_zero("new_moves")).alias("moves"),
    )
    updated_tables = {
        "reservation_room": current_links.select("owner", "item").toDF(*key),
        "moved_links": merged_lineage,
    }
    destination_rooms = results.filter("applied").selectExpr("new_item AS room_number")
    decisions = results.select("entry_id", "outcome", "reason")
    return decisions, Change(replace=updated_tables) | build_reserved_flag_change(
        tables["room"], destination_rooms
    )


def decide_transfers(tables: Store, entries: DataFrame) -> tuple[DataFrame, Change]:
    """Validate service order transfers and return the decisions and the updated orders.

    Transfers span customers, so they cannot be partitioned by customer. Instead, `owner` is the
    order's connected component in the graph of eligible transfers.
    """
    table = TABLES["service_customer"]
    requests = entries.select(
        "entry_id",
        F.struct("service_id", "person_id").cast(_ORDER_STRUCT_TYPE).alias("item"),
        F.col("new_service_id").alias("service_id"),
        F.coalesce("new_person_id", "person_id").alias("customer_id"),
    )
    moves = outcomes.check_foreign_keys(outcomes.init_outcomes(requests), table, tables)
    moves = materialize(
        moves.withColumns({"new_item": F.struct(*table.key), "adds": F.lit(False)})
    )
    edges = moves.filter(outcomes.is_undecided()).select(
        F.xxhash64("item"), F.xxhash64("new_item")
    )
    components = connected_components(edges.toDF("a", "b"))

    def with_owner(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df.withColumn("node", F.xxhash64("item")), components, "node"
        )
        return materialize_if_large(
            joined.select(*df.columns, F.ifnull("component", "node").alias("owner"))
        )

    orders = with_owner(
        tables[table.name].distinct().select(F.struct(*table.key).alias("item"))
    )
    results = decide_moves(orders, with_owner(moves))
    current_orders = (
        build_link_history(orders, results)
        .filter(F.col("ended").isNull())
        .select("item.*")
    )

    previous_lineage = _read_lineage(tables, "moved_orders").withColumnRenamed(
        "item", "origin"
    )
    traced_moves = lookup_join(trace_move_origins(results), previous_lineage, "origin")
    traced_moves = materialize_if_large(
        traced_moves.withColumn("original", F.coalesce("original", "origin"))
    )
    new_lineage = traced_moves.groupBy("origin", "original").agg(
        F.max_by("new_item", "entry_id").alias("item")
    )
    unchanged_lineage = previous_lineage.join(
        new_lineage, "origin", "left_anti"
    ).withColumnRenamed("origin", "item")
    decisions = results.join(traced_moves, "entry_id", "left").select(
        "entry_id",
        "outcome",
        "reason",
        *(
            F.col("original")[column].alias(f"original_{column}")
            for column in table.key
        ),
    )
    updated_tables = {
        table.name: current_orders,
        "moved_orders": unchanged_lineage.unionByName(new_lineage.drop("origin")),
    }
    return decisions, Change(replace=updated_tables)


def _read_lineage(store: Store, name: str) -> DataFrame:
    return (
        store[name]
        if name in store.published
        else empty_dataframe(store.spark, _LINEAGE_SCHEMAS[name])
    )


TRANSFER_ORDERS_STEP = Step(
    f"{SCRIPT_PREFIX}transfer",
    [("update", "service_customer")],
    ["person_id", "service_id", "new_service_id", "new_person_id"],
    decide_transfers,
)
UPDATE_ORDERS_STEP = Step(
    "update_service_customer",
    [("update", "service_customer")],
    ["person_id", "service_id", "new_service_id"],
    decide_order_changes,
)
UPDATE_RESERVATION_ROOM = Step(
    "update_reservation_room",
    [("update", "reservation_room")],
    ["reservation_id", "room_number", "new_room_number"],
    decide_room_moves,
)


def change_service_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Switch orders to another service, applying the eligibility rule to the new service.

    Publishes `service_customer`. Returns each entry's outcome (not_found, missing_parent,
    status_mismatch, duplicate or accepted) and the customer's order count after the entry.
    """
    store = run_steps(spark, source, target, UPDATE_ORDERS_STEP)
    return store[UPDATE_ORDERS_STEP.decisions].drop("reason")


def transfer_service_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply a script's order transfers to another customer or service, if the recipient is eligible.

    Publishes `service_customer`. Returns each entry's outcome, as `change_service_orders` does,
    and for accepted entries the original key of the transferred order.
    """
    store = run_steps(spark, source, target, TRANSFER_ORDERS_STEP)
    return store[TRANSFER_ORDERS_STEP.decisions].drop("reason")


def move_reservation_rooms(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Move reservations to other rooms and flag each destination room as reserved.

    Only keys are checked, not dates or capacity. Publishes `reservation_room` and `room`. Returns
    every current link with its original room and the number of moves applied to it, across all
    runs on the target.
    """
    store = run_steps(spark, source, target, UPDATE_RESERVATION_ROOM)
    key = TABLES["reservation_room"].key
    return (
        store["reservation_room"]
        .join(store["moved_links"], key, "left")
        .select(
            *key,
            F.coalesce("original_room_id", "room_id").alias("original_room_id"),
            coalesce_zero("moves").alias("moves"),
        )
    )
