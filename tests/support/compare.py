"""Helpers for comparing results regardless of row order."""

import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import duckdb
import pytest


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def mask_floats(row):
        values = (tuple(value) if isinstance(value, list) else value for value in row)
        return tuple(float if isinstance(value, float) else value for value in values)

    def group_floats_by_row(rows):
        floats = {}
        for row in rows:
            floats.setdefault(mask_floats(row), []).extend(
                v for v in row if isinstance(v, float)
            )
        return floats

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {sorted(unexpected, key=str)[:5]}, missing {sorted(missing, key=str)[:5]}"
    expected_floats = group_floats_by_row(expected)
    for row, floats in group_floats_by_row(actual).items():
        assert not floats or sorted(floats) == pytest.approx(
            sorted(expected_floats[row]), 1e-9, 1e-6
        )


def run_sql(source_dir, query):
    """Run a DuckDB query over a directory of Parquet tables. Return the column names and rows."""
    with duckdb.connect() as connection:
        for path in source_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def run_in_parallel(job, items):
    """Run `job` on each item in a thread pool and return the futures, keyed by item.

    Small Spark jobs spend most of their time waiting, so running them concurrently is faster.
    """
    with ThreadPoolExecutor(8) as pool:
        return {item: pool.submit(job, item) for item in items}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
