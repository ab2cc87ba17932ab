"""Error-bound tests for approximate aggregations and models, which have no exact output."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from innkeep.plans.models.failure_risk import payment_failure_risk
from innkeep.plans.models.forecast import occupancy_forecast
from innkeep.plans.models.segments import FEATURE_COLUMNS, guest_segments
from innkeep.plans.reports import estimates
from innkeep.plans.reports.occupancy import nightly_occupancy, repack_rooms
from innkeep.schema import TABLES
from innkeep.sources.tables import open_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.hotels import march, read_hotel, write_hotel


@pytest.fixture(scope="module")
def medium(data_sets):
    return data_sets / "sf0.01"


@pytest.fixture(params=["medium", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_guests_is_within_five_percent(spark, source):
    ids_by_period = defaultdict(list)
    for stay in read_hotel(source)["reservation"]:
        if stay["arrival"] and stay["customer_id"] is not None:
            month = stay["arrival"].replace(day=1)
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ):
                ids_by_period[period].append(stay["customer_id"])
    rows = collect_rows(estimates.approx_distinct_guests(spark, source))
    assert_same_rows(
        (row[:3] for row in rows), ((*p, len(ids)) for p, ids in ids_by_period.items())
    )
    for grain, start, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(ids_by_period[grain, start])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    groups = defaultdict(list)
    for payment in read_hotel(source)["payment"]:
        if payment["status"] == "Completed" and payment["amount"] is not None:
            currency = (
                payment["currency"] and payment["currency"].encode().lower().decode()
            )
            groups[currency, payment["method"]].append(payment["amount"])
    rows = collect_rows(estimates.approx_payment_quantiles(spark, source))
    assert_same_rows(
        (row[:3] for row in rows), ((*g, len(v)) for g, v in groups.items())
    )
    for currency, method, count, *quantiles in rows:
        amounts = groups[currency, method]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in amounts
            assert (
                sum(amount < quantile for amount in amounts)
                <= (probability + 0.005) * count
            )
            assert (
                sum(amount <= quantile for amount in amounts)
                >= (probability - 0.005) * count
            )


def test_approx_heavy_payers_when_cardinality_exceeds_sketch_size(spark):
    id_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 190 = 1 THEN -2 WHEN id % 130 = 2 THEN -3
                       WHEN id % 50 != 7 THEN id END AS customer_id"""
    payments_df = spark.range(300_000).selectExpr(id_expr)
    counts = Counter(row.customer_id for row in payments_df.dropna().collect())
    rows = collect_rows(estimates.approx_heavy_payers(spark, {"payment": payments_df}))
    assert counts[-2] < 0.004 * counts.total() and counts[-3] >= 0.005 * counts.total()
    assert {row[0] for row in rows} == {-1, -3}
    for customer_id, estimate, total_count in rows:
        assert total_count == counts.total()
        assert abs(estimate - counts[customer_id]) <= 0.001 * total_count


def test_failure_risk_meets_holdout_auc_and_is_calibrated(spark, medium):
    scored = payment_failure_risk(spark, medium).toPandas()
    assert scored.risk.between(0, 1).all()
    labeled = scored.dropna()
    failed = labeled.failed.astype(bool)
    ranks = labeled.risk.rank()[failed]
    assert (ranks.mean() - (failed.sum() + 1) / 2) / (~failed).sum() >= 0.68
    assert labeled.risk.mean() == pytest.approx(failed.mean(), abs=0.02)


def test_failure_risk_has_no_label_leakage(spark, messy):
    payments_df = open_tables(spark, messy)["payment"]
    masked_status = F.when(
        F.expr("pay_time < TIMESTAMP_NTZ '2023-07-01'"), F.col("status")
    )
    masked_tables = {
        "payment": payments_df.withColumn("status", masked_status).repartition(3)
    }
    scores = [
        dict(collect_rows(payment_failure_risk(spark, tables), "payment_id", "risk"))
        for tables in (messy, masked_tables)
    ]
    assert scores[0] == scores[1]
    assert all(0 <= risk <= 1 for risk in scores[0].values())


@pytest.mark.parametrize(
    "past, risk", [("Pending", 0.5), ("Completed", 0), ("Failed", 1)]
)
def test_failure_risk_with_fewer_than_two_training_classes(spark, hotel, past, risk):
    train = (1, 10, datetime(2023, 1, 1), "card", past)
    holdout = (2, None, datetime(2023, 8, 1))
    source = hotel(payment=[train, holdout])
    assert collect_rows(payment_failure_risk(spark, source)) == [(2, None, risk)]


def test_failure_risk_distinguishes_rare_currencies(spark, hotel):
    failure_stats = {f"aa{letter}": (4, 40) for letter in "abcdefghijklmn"}
    failure_stats |= {"bad": (18, 20), "fin": (0, 20)}
    train = [
        (
            0,
            10,
            datetime(2023, 1, 1),
            "card",
            "Failed" if n < failures else "Completed",
            currency,
        )
        for currency, (failures, count) in failure_stats.items()
        for n in range(count)
    ]
    codes = ["fin", "aaa", "bad"]
    holdout = [
        (n, 10, datetime(2023, 8, 1), "card", None, code)
        for n, code in enumerate(codes)
    ]
    scored_df = payment_failure_risk(spark, hotel(payment=train + holdout)).orderBy(
        "payment_id"
    )
    low_risk, base_risk, high_risk = (row.risk for row in scored_df.collect())
    assert (
        low_risk < 0.03
        and base_risk == pytest.approx(0.1, abs=0.02)
        and high_risk > 0.8
    )


def test_forecast_learns_weekly_seasonality_from_old_history(spark, tmp_path):
    saturdays = [date(2017, 1, 7) + timedelta(weeks=n) for n in range(100)]
    old_stays = [
        (n, 1, day, day + timedelta(1)) for n, day in enumerate(saturdays, start=1)
    ]

    def get_saturday_to_friday_ratio(stays):
        source = write_hotel(
            tmp_path / str(len(stays)),
            room_type=[(1,)],
            room=[(number, 1, 50, 1, None, 1) for number in (101, 102)],
            reservation=[(0, 1, date(2017, 1, 1), date(2023, 11, 1)), *stays],
            reservation_room=[(0, 101), *((stay[0], 102) for stay in stays)],
        )
        forecast = dict(
            collect_rows(occupancy_forecast(spark, source), "night", "forecast")
        )
        return forecast[date(2023, 11, 4)] / forecast[date(2023, 11, 3)]

    assert (
        get_saturday_to_friday_ratio([]) == 1
        and get_saturday_to_friday_ratio(old_stays) > 1.2
    )


def test_forecast_beats_prior_year_mean_baseline(spark, data_sets):
    source = data_sets / "sf0.1"
    nightly_df = nightly_occupancy(spark, source)
    prior_year_df = nightly_df.where("night BETWEEN '2022-11-01' AND '2023-10-31'")
    baseline = dict(prior_year_df.groupBy("type_id").avg("occupied_rooms").collect())
    rows = occupancy_forecast(spark, source).collect()
    actuals = nightly_df.where("night BETWEEN '2023-11-01' AND '2023-11-28'")
    actuals = collect_rows(actuals, "type_id", "night", "occupied_rooms")
    assert_same_rows((row[:3] for row in rows), actuals)
    abs_error = sum(abs(row.forecast - row.occupied_rooms) for row in rows)
    assert abs_error <= 0.85 * sum(
        abs(baseline[row.type_id] - row.occupied_rooms) for row in rows
    )


def test_forecast_ignores_stays_after_training_cutoff(spark, messy):
    tables = {name: open_tables(spark, messy)[name] for name in TABLES}
    pre_cutoff = tables | {
        "reservation": tables["reservation"].where("arrival < '2023-11-01'")
    }
    forecasts = [
        collect_rows(occupancy_forecast(spark, inputs), "type_id", "night", "forecast")
        for inputs in (tables, pre_cutoff)
    ]
    assert_same_rows(*forecasts)
    room_counts = Counter(room["room_type_id"] for room in read_hotel(messy)["room"])
    assert all(
        0 <= forecast <= room_counts[type_id] for type_id, _, forecast in forecasts[0]
    )


@pytest.mark.parametrize(
    "arrival, forecast", [(date(2023, 10, 31), 1), (date(2023, 11, 5), 0)]
)
def test_forecast_with_minimal_history(spark, hotel, arrival, forecast):
    source = hotel(
        room_type=[(1,)],
        room=[(101, 1, 50, 1, None, 1)],
        reservation=[(1, 1, arrival, date(2023, 11, 9))],
        reservation_room=[(1, 101)],
    )
    assert (
        collect_rows(occupancy_forecast(spark, source), "forecast")
        == [(forecast,)] * 28
    )


def test_segments_are_compact_and_deterministic(spark, medium):
    guests = guest_segments(spark, medium).toPandas()
    features = np.log(guests[list(FEATURE_COLUMNS)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(guests.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) + 1 == guests.segment).mean() >= 0.95
    within_cluster_sq_distances = sq_distances[
        np.arange(len(guests)), guests.segment - 1
    ]
    assert within_cluster_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()

    tables = open_tables(spark, medium)
    reshuffled = {
        name: tables[name].repartition(5) for name in ("reservation", "hotel_customer")
    }
    rerun_rows = collect_rows(
        guest_segments(spark, reshuffled), "customer_id", "segment"
    )
    assert dict(rerun_rows) == dict(zip(guests.customer_id, guests.segment))


def test_near_identical_guests_leave_no_segment_empty(spark, hotel):
    stays = [(n, n, march(1), march(2), 100_000 + n if n else 1) for n in range(201)]
    source = hotel(hotel_customer=[(n,) for n in range(201)], reservation=stays)
    guests = guest_segments(spark, source).toPandas()
    log_spend = np.log(guests.nightly_spend)
    centroids = log_spend.groupby(guests.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    nearest = (
        abs(log_spend.to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1) + 1
    )
    assert (nearest == guests.segment).mean() >= 0.95


def test_guests_with_identical_features_share_a_segment(spark, hotel):
    stays = [(n, n % 2, march(1), march(1 + n // 2), 30) for n in range(8)]
    stays.append((9, 1, march(1), None, 5))
    source = hotel(hotel_customer=[(0,), (1,)], reservation=stays)
    assert sorted(collect_rows(guest_segments(spark, source))) == [
        (0, 3, 2, 15, 1),
        (1, 3, 2, 15, 1),
    ]


def test_repack_rooms_uses_minimum_rooms_without_overlap(spark, source):
    tables = read_hotel(source)
    room_types = {room["room_number"]: room["room_type_id"] for room in tables["room"]}
    upcoming_stays = {
        stay["reservation_id"]: (stay["arrival"], stay["departure"])
        for stay in tables["reservation"]
        if date(2024, 1, 1)
        <= (stay["arrival"] or date.min)
        <= (stay["departure"] or date.min)
    }
    links = {
        (link["reservation_id"], link["room_id"]) for link in tables["reservation_room"]
    }
    expected = [
        (reservation_id, room_id, room_types[room_id], *upcoming_stays[reservation_id])
        for reservation_id, room_id in links
        if reservation_id in upcoming_stays and room_types.get(room_id) is not None
    ]
    rows = repack_rooms(spark, source).collect()
    assert_same_rows((row[:5] for row in rows), expected)
    occupied_slots = [
        (row.room_type_id, day, row.slot)
        for row in rows
        for day in range(row.arrival.toordinal(), row.departure.toordinal() + 1)
    ]
    assert len(set(occupied_slots)) == len(occupied_slots)
    peaks = defaultdict(int)
    for (type_id, _), occupancy in Counter(slot[:2] for slot in occupied_slots).items():
        peaks[type_id] = max(peaks[type_id], occupancy)
    assert all(
        1 <= row.slot <= row.rooms_needed == peaks[row.room_type_id] for row in rows
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (estimates.approx_distinct_guests, [("all", None, 0, 0)]),
        (estimates.approx_payment_quantiles, []),
        (estimates.approx_heavy_payers, []),
        (payment_failure_risk, []),
        (occupancy_forecast, []),
        (guest_segments, []),
        (repack_rooms, []),
    ],
)
def test_jobs_handle_empty_input(spark, hotel, job, expected):
    assert collect_rows(job(spark, hotel())) == expected
