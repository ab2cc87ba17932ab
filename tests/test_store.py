"""Test table publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from innkeep.session import run_concurrently
from innkeep.sources import tables
from innkeep.sources.scratch import materialize, scratch_scope, get_shared_folder
from innkeep.sources.tables import Change, Store, Upsert, open_store, open_tables
from tests.support.compare import collect_rows


def make_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(key, value)"
    )


def test_reader_has_snapshot_isolation(spark, target):
    writer = Store(spark, target)
    writer.publish(Change(replace={"notes": make_key_value_df(spark, (1, "old"))}))
    reader = Store(spark, target)
    writer.publish(Change(replace={"notes": make_key_value_df(spark, (1, "new"))}))
    assert collect_rows(reader["notes"]) == [(1, "old")]
    assert collect_rows(Store(spark, target)["notes"]) == [(1, "new")]
    (unused_dir,) = writer.unused_directories()
    assert Path(unused_dir).name in reader["notes"].inputFiles()[0]


def test_publish_is_atomic_when_one_table_fails(spark, target):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS INT) AS key"
    )
    change_set = Change(
        replace={"good": make_key_value_df(spark, (1, "a")), "bad": failing_df}
    )
    with pytest.raises(Exception, match="disk full"):
        Store(spark, target).publish(change_set)
    assert Store(spark, target).version == 0


def test_stale_writer_is_rejected(spark, target):
    first_writer = Store(spark, target)
    stale_writer = Store(spark, target)
    first_writer.publish(
        Change(append={"notes": make_key_value_df(spark, (1, "first"))})
    )
    with pytest.raises(FileExistsError):
        stale_writer.publish(
            Change(append={"notes": make_key_value_df(spark, (1, "second"))})
        )
    assert collect_rows(Store(spark, target)["notes"]) == [(1, "first")]


def test_appends_add_parts_until_compaction_or_upsert(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    store, expected = Store(spark, target), {}
    for i, expected_parts in enumerate([1, 2, 3, 1, 2, 1, 2, 3, 1, 2, 1]):
        if i % 5:
            rows = [(100 + i, i)]
            store.publish(Change(append={"notes": make_key_value_df(spark, *rows)}))
        else:
            rows = [(i % 2, i), (99 + i, i)]
            store.publish(
                Change(
                    upsert={"notes": Upsert(make_key_value_df(spark, *rows), ["key"])}
                )
            )
        expected.update(rows)
        assert sorted(collect_rows(Store(spark, target)["notes"])) == sorted(
            expected.items()
        )
        assert len(store.published["notes"].parts) == expected_parts


def test_first_append_does_not_copy_source(spark, hotel, target, tmp_path):
    source = hotel(hotel_customer=[(1,), (2,)])
    for source_dir, target_dir in [(source, target), (target, tmp_path / "later")]:
        store = open_store(spark, source_dir, target_dir)
        store.publish(
            Change(append={"hotel_customer": store["hotel_customer"].limit(1)})
        )
        assert spark.read.parquet(f"{target_dir}/data/*/*").count() == 1
    assert Store(spark, tmp_path / "later")["hotel_customer"].count() == 4


def test_unchanged_tables_are_read_from_source(spark, hotel, target):
    source = hotel(hotel_customer=[(1,)])
    open_store(spark, source, target).publish(
        Change(replace={"notes": make_key_value_df(spark, (1, "a"))})
    )
    assert collect_rows(Store(spark, target)["hotel_customer"], "customer_id") == [(1,)]


def test_string_columns_are_cast_to_declared_schema(spark):
    raw_df = spark.createDataFrame([("101", "99.50")], ["room_number", "cost"])
    assert collect_rows(open_tables(spark, {"room": raw_df})["room"]) == [(101, 100)]


def test_merging_change_sets_for_same_table_raises(spark):
    df = make_key_value_df(spark, (1, "a"))
    with pytest.raises(ValueError, match="notes"):
        Change(replace={"notes": df}) | Change(append={"notes": df})


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(make_key_value_df(spark, (1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(make_key_value_df(spark, (1, "a")))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(unscoped_df))
        scoped_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert collect_rows(unscoped_df) == [(1, "a")]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
