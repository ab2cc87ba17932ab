"""Test distributed operators against brute force, with thresholds low enough to be triggered."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from innkeep.operators.admission import (
    ROOM,
    TWIN,
    Holds,
    find_blocked_requests,
    partition_by_conflict_group,
)
from innkeep.operators.calendar import compute_daily_totals, range_join
from innkeep.operators.components import connected_components
from innkeep.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    filter_unseen_entries,
)
from innkeep.operators.moves import apply_moves, build_link_history, build_link_lineage
from innkeep.operators.ordered import (
    as_of_join,
    running_max,
    lowest,
    running_row_number,
    with_running_aggregates,
    total,
)
from innkeep.operators.packing import assign_slots
from innkeep.operators.redating import find_inverted_date_changes
from innkeep.operators.skew import is_small
from innkeep.schema import MAX_ENTRY_ID
from innkeep.sources.scratch import materialize
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)
from tests.support.hotels import march

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third have key 7 and a sixth a null key. Some values are null."""
    return materialize(
        spark.range(30_000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1009 END AS key",
            "xxhash64(id) AS time",
            "nullif(id % 11 - 5, 0) AS value",
        )
    )


def get_largest_task_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("at_scale")
def test_running_aggregates_match_window_functions_and_split_hot_key(spark, skewed):
    value = F.col("value")
    timed_value = F.struct("time", "value")
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["time"],
        number=running_row_number(),
        sum=total(value),
        low=lowest(value),
        previous=running_max(timed_value, own_row=False),
    )
    window = Window.partitionBy("key").orderBy("time")
    window_exprs = (F.row_number(), F.sum(value), F.min(value), F.lag(timed_value))
    expected_df = skewed.select("*", *(expr.over(window) for expr in window_exprs))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    with settings(spark, NO_COALESCING):
        assert (
            get_largest_task_share(actual_df)
            < 0.25
            < 1 / 3
            < get_largest_task_share(expected_df)
        )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(1, 900, 2).selectExpr("id AS key", "-id AS detail")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(collect_rows(lookup_join(skewed, lookup_df, "key", how)), expected)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "columns", [["key", "time"], ["key"]], ids=["distinct", "exact_copies"]
)
def test_lookup_join_handles_skew_without_broadcast(spark, skewed, columns):
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS detail")
    joined_df = lookup_join(skewed.select(*columns), lookup_df, "key", drop_copies=True)
    assert "Broadcast" not in get_physical_plan(joined_df)
    with settings(spark, NO_COALESCING):
        assert get_largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("at_scale")
def test_salted_join_handles_skew_on_either_side(spark, skewed):
    small_df = spark.range(1000).selectExpr(
        "if(id < 900, id, 11) AS key", "id AS detail"
    )
    expected = collect_rows(skewed.join(small_df, "key"), "time", "detail")
    for sides in ([skewed, small_df], [small_df, skewed]):
        joined_df = salted_join(*sides, ["key"])
        assert_same_rows(collect_rows(joined_df, "time", "detail"), expected)
        with settings(spark, NO_COALESCING):
            assert get_largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("at_scale")
def test_late_entry_does_not_trigger_full_history_scan(spark):
    history_df = materialize(spark.range(10_000).toDF("entry_id"))
    batch_df = spark.range(9_998, 10_002).union(spark.range(5, 6)).toDF("entry_id")
    unseen_df = filter_unseen_entries(batch_df, [history_df])
    assert sorted(collect_rows(unseen_df)) == [(10_000,), (10_001,)]
    assert "LessThanOrEqual(entry_id,5)" in get_physical_plan(unseen_df)
    assert (
        collect_rows(
            filter_unseen_entries(batch_df.filter("entry_id = 5"), [history_df])
        )
        == []
    )
    assert collect_rows(filter_unseen_entries(batch_df.limit(0), [history_df])) == []


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_join_with_small_batch_does_not_shuffle_large_table(spark, skewed, how):
    batch_df = materialize(
        skewed.filter("key = 14").select("time").union(spark.range(3))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert is_small(batch_df) and not is_small(skewed)
        joined_df = lookup_join(batch_df, skewed, "time", how)
        assert "SortMergeJoin" not in get_physical_plan(joined_df)
        assert_same_rows(
            collect_rows(joined_df), collect_rows(batch_df.join(skewed, "time", how))
        )


def test_prefilter_applies_only_to_small_key_sets(spark, skewed):
    keys_df = spark.range(14, 16).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert_same_rows(
            collect_rows(prefilter_by_keys(skewed, keys_df)),
            collect_rows(skewed.filter("key IN (14, 15)")),
        )
        assert prefilter_by_keys(skewed, skewed.select("key")) is skewed


@pytest.mark.usefixtures("either_scale")
def test_as_of_join_matches_only_strictly_earlier_events(spark):
    events_df = spark.range(0, 600, 5).selectExpr(
        "id AS entry_id", "nullif(id % 3, 2) AS key"
    )
    events_df = events_df.withColumn("cost", -F.col("entry_id"))
    entries_df = spark.range(600).selectExpr(
        "id AS entry_id", "nullif(id % 4, 3) AS key"
    )
    expected = []
    for entry_id, key in collect_rows(entries_df):
        earlier_ids = [
            event_id for event_id in range(0, entry_id, 5) if event_id % 3 == key != 2
        ]
        expected.append((entry_id, -earlier_ids[-1] if earlier_ids else None))
    joined_df = as_of_join(entries_df, events_df, ["key"], "price")
    assert_same_rows(collect_rows(joined_df, "entry_id", "price.cost"), expected)


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = random.Random(0).sample(range(1000, 9000), 400)
    groups = [chain, list(range(300)), *([n, n + 1] for n in range(10_000, 10_040, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((n, 0) for n in range(300)),
        *map(tuple, groups[2:]),
    ]
    edges += [*edges[:20], (-5, -5)]
    labels_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), remainder_edges=10
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, groups)
    )


def random_moves():
    rng = random.Random(1)
    links = {(owner, item) for owner in range(4) for item in rng.sample(range(9), 4)}
    moves = []
    for entry_id in range(400):
        is_insert = rng.random() < 0.01
        item = None if is_insert else rng.randrange(9)
        owner = rng.choice([0] * 6 + [1, 1, 2] + [None] * 2 * (not is_insert))
        moves.append(
            (entry_id, owner, item, rng.randrange(9), is_insert, rng.random() < 0.9)
        )
    return links, moves


def relayed_moves():
    """Move one link to a new item at every step, so no chunk can predict its initial state."""
    return {(0, 0), (0, -1)}, [(n, 0, n, n + 1, False, True) for n in range(170)]


@pytest.mark.parametrize("make_moves", [random_moves, relayed_moves])
def test_chunked_moves_match_sequential_reference(spark, make_moves):
    links, moves = make_moves()
    state = {link: (link[1], 0) for link in links}
    expected = []
    for entry_id, owner, item, new_item, is_insert, allowed in moves:
        found = is_insert or (owner, item) in state
        applied = (
            found and allowed and (new_item == item or (owner, new_item) not in state)
        )
        if applied:
            origin, move_count = (
                (new_item, -1) if is_insert else state.pop((owner, item))
            )
            state[owner, new_item] = (origin, move_count + 1)
        expected.append((entry_id, found, applied))

    links_df = spark.createDataFrame(list(links), "owner long, item long")
    schema = "entry_id long, owner long, item long, new_item long, adds boolean, allowed boolean"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decisions_df = apply_moves(
            links_df, spark.createDataFrame(moves, schema), piece_size=50
        )
    assert_same_rows(
        collect_rows(decisions_df, "entry_id", "found", "applied"), expected
    )
    active_links_df = build_link_history(links_df, decisions_df).filter("ended IS NULL")
    assert_same_rows(collect_rows(active_links_df, "owner", "item"), state)
    lineage = [
        (*link, origin, count) for link, (origin, count) in state.items() if count
    ]
    assert_same_rows(collect_rows(build_link_lineage(decisions_df)), lineage)


def random_requests(draw):
    for entry_id in range(1500):
        first_day = draw.randrange(25)
        stay_until = (
            entry_id + draw.randrange(300) if draw.random() < 0.2 else MAX_ENTRY_ID
        )
        room_until = min(
            stay_until,
            entry_id + draw.randrange(300) if draw.random() < 0.2 else MAX_ENTRY_ID,
        )
        room, customer = (draw.choice([0, draw.randrange(count)]) for count in (60, 9))
        dates = (march(first_day), march(first_day + draw.choice([0, 1, 1, 4])))
        yield entry_id, room, customer, *dates, room_until, stay_until, draw.random() < 0.9


def mistyped_requests(draw):
    """Yield stays spanning days to millennia that start and end near date bucket boundaries."""
    boundaries = [
        date(1970, 1, 1) + timedelta(512 * n + d)
        for n in range(-4, 5)
        for d in (-1, 0, 9)
    ]
    for entry_id in range(600):
        dates = sorted(
            draw.choices([*boundaries, date(1, 1, 1), date(9999, 12, 31)], k=2)
        )
        yield entry_id, draw.randrange(70), draw.randrange(
            3
        ), *dates, MAX_ENTRY_ID, MAX_ENTRY_ID, True


def agency_requests(draw):
    """Yield one customer's overlapping requests for many rooms, most of them later cancelled."""
    for entry_id in range(600):
        first_day = draw.randrange(12)
        stay_until = (
            MAX_ENTRY_ID if entry_id % 97 == 96 else entry_id + draw.randrange(60)
        )
        room_until = min(
            stay_until, draw.choice([MAX_ENTRY_ID, entry_id + draw.randrange(60)])
        )
        dates = (march(first_day), march(first_day + draw.randrange(3)))
        yield entry_id, draw.randrange(8), 7, *dates, room_until, stay_until, True


def chained_requests(_):
    """Yield requests that each block the next, alternating room conflicts and duplicate stays."""
    for entry_id in range(150):
        yield entry_id, entry_id // 2, (entry_id + 1) // 2, march(1), march(
            2
        ), MAX_ENTRY_ID, MAX_ENTRY_ID, True


@pytest.mark.parametrize(
    "make_requests", [random_requests, mistyped_requests, chained_requests]
)
def test_multi_pass_admission_matches_sequential_reference(spark, make_requests):
    assert_admission_matches_reference(spark, make_requests)


@pytest.mark.parametrize(
    "make_requests, size", [(agency_requests, 150), (chained_requests, 41)]
)
def test_chunked_admission_matches_sequential_reference(spark, make_requests, size):
    assert_admission_matches_reference(spark, make_requests, piece_size=size)


@pytest.mark.usefixtures("at_scale")
def test_chunked_admission_matches_sequential_reference_at_scale(spark):
    assert_admission_matches_reference(spark, agency_requests, piece_size=250)


def assert_admission_matches_reference(spark, make_requests, **options):
    requests = list(make_requests(random.Random(2)))
    accepted = []
    expected = []
    for (
        entry_id,
        room,
        customer,
        arrival,
        departure,
        room_until,
        stay_until,
        valid,
    ) in requests:
        has_room_conflict = any(
            r[0] == room
            and r[4] > entry_id
            and (r[2] <= arrival <= r[3] or r[2] <= departure <= r[3])
            for r in accepted
        )
        is_duplicate = any(
            r[1:4] == (customer, arrival, departure) and r[5] > entry_id
            for r in accepted
        )
        if has_room_conflict or is_duplicate:
            expected.append((entry_id, ROOM if has_room_conflict else TWIN))
        elif valid:
            accepted.append(
                (room, customer, arrival, departure, room_until, stay_until)
            )

    stay_schema = "room_number long, customer_id long, arrival date, departure date"
    schema = (
        f"entry_id long, {stay_schema}, room_until long, stay_until long, valid boolean"
    )
    empty_df = materialize(
        spark.createDataFrame([], f"{stay_schema}, since long, until long")
    )
    requests_df = materialize(spark.createDataFrame(requests, schema))
    blocked_df = find_blocked_requests(
        requests_df, Holds(empty_df, empty_df), **options
    )
    assert_same_rows(collect_rows(blocked_df), expected)


def test_independent_conflict_groups_are_distributed_across_partitions(spark):
    requests_df = spark.range(4000).selectExpr(
        "id AS entry_id",
        "id DIV 40 DIV 2 AS room_number",
        "(id DIV 40 + 1) DIV 2 AS customer_id",
        "date_add(DATE '2024-03-01', int(id % 40)) AS arrival",
        "arrival AS departure",
    )
    with settings(spark, NO_COALESCING):
        groups_df = partition_by_conflict_group(
            requests_df, F.array(2 * F.unix_date("arrival"))
        )
        assignments = set(
            collect_rows(groups_df, "arrival", "chain", F.spark_partition_id())
        )
    assert len(assignments) == len({group_id for _, group_id, _ in assignments}) == 40
    assert len({partition_id for *_, partition_id in assignments}) >= 6


def test_large_conflict_group_is_split_across_partitions(spark):
    requests_df = spark.range(250_000).selectExpr(
        "id AS entry_id",
        "id % 50 AS room_number",
        "7L AS customer_id",
        "DATE '2024-03-01' AS arrival",
        "arrival AS departure",
    )
    with settings(spark, NO_COALESCING):
        groups_df = partition_by_conflict_group(
            requests_df, F.array(2 * F.unix_date("arrival"))
        )
        assignments_df = materialize(
            groups_df.withColumn("task", F.spark_partition_id())
        )
    assert assignments_df.select("chain").distinct().count() == 1
    assert assignments_df.select("task").distinct().count() > 1
    chunk_bounds_df = assignments_df.groupBy("piece").agg(
        F.min("entry_id"), F.max("entry_id")
    )
    expected = [(1, 0, 99_999), (2, 100_000, 199_999), (3, 200_000, 249_999)]
    assert_same_rows(collect_rows(chunk_bounds_df), expected)


def test_chunked_date_changes_match_sequential_reference(spark):
    rng, changes, expected = random.Random(5), [], []
    initial_dates = {
        0: (march(5), march(9)),
        1: (None, march(3)),
        2: (march(9), march(2)),
    }
    current_dates = dict(initial_dates)
    for entry_id in range(200):
        stay_id, day = rng.choice([0, 0, 0, 1, 2]), march(rng.randrange(15))
        new_dates = rng.choice([(day, None), (None, day)])
        changes.append((stay_id, *new_dates, entry_id))
        arrival, departure = (
            new or old for new, old in zip(new_dates, current_dates[stay_id])
        )
        if arrival and arrival > departure:
            expected.append((entry_id,))
        else:
            current_dates[stay_id] = (arrival, departure)
    schema = "reservation_id long, arrival date, departure date"
    stays_df = spark.createDataFrame(
        [(stay_id, *days) for stay_id, days in initial_dates.items()], schema
    )
    changes_df = spark.createDataFrame(changes, f"{schema}, entry_id long")
    assert_same_rows(
        collect_rows(find_inverted_date_changes(stays_df, changes_df, piece_size=4)),
        expected,
    )


def test_range_join_matches_each_covering_period_exactly_once(spark):
    periods = [
        (row[0], row[2], *row[3:5]) for row in mistyped_requests(random.Random(4))
    ][:90]
    points = {(key, day) for _, key, *dates in periods for day in dates}
    joined_df = range_join(
        spark.createDataFrame(list(points), ["key", "day"]),
        spark.createDataFrame(periods, ["id", "key", "first_day", "last_day"]),
        ["key"],
    )
    expected = [
        (key, day, period_id)
        for key, day in points
        for period_id, period_key, first_day, last_day in periods
        if key == period_key and first_day <= day <= last_day
    ]
    assert_same_rows(collect_rows(joined_df), expected)


def test_daily_totals_carry_across_date_buckets(spark):
    rng, start = random.Random(3), date(1968, 6, 1)
    periods = []
    for _ in range(80):
        first = start + timedelta(rng.randrange(1500))
        last = first + timedelta(rng.choice([0, 3, 511, 512, 1200]))
        periods.append((first, last, rng.randrange(9)))
    days = [start + timedelta(offset) for offset in range(700, 2900)]
    horizon_df = spark.createDataFrame(
        [(days[0], days[-1])], "first_day date, last_day date"
    )
    periods_df = spark.createDataFrame(
        periods, "first_day date, last_day date, weight int"
    )
    expected = [
        (day, sum(w for first, last, w in periods if first <= day <= last))
        for day in days
    ]
    assert_same_rows(
        collect_rows(
            compute_daily_totals(periods_df, horizon_df, [], load=F.col("weight"))
        ),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
def test_slots_assigned_across_tasks_do_not_overlap(spark):
    periods_df = spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, id % 5, 0) AS pool",
        "date_add(DATE '2024-03-01', pmod(hash(id), 12)) AS first_day",
        "date_add(first_day, pmod(hash(id, 1), 4)) AS last_day",
    )
    assignments = assign_slots(periods_df, "pool", slots_per_task=7).collect()
    assert sorted(row.id for row in assignments) == list(range(900))
    occupied_slots = [
        (row.pool, day, row.slot)
        for row in assignments
        for day in range(row.first_day.toordinal(), row.last_day.toordinal() + 1)
    ]
    assert len(set(occupied_slots)) == len(occupied_slots)
    occupancy = Counter(slot[:2] for slot in occupied_slots)
    for row in assignments:
        assert (
            1
            <= row.slot
            <= row.slots
            == max(n for key, n in occupancy.items() if key[0] == row.pool)
        )
