"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from innkeep.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without one. It gets a folder that goes when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(str(TemporaryFolder(spark, f"file://{tempfile.gettempdir()}")))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, which is safe once a job has published.

    Without this cleanup, a long-running stream would fill the checkpoint directory.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, filed_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating their lineage.

    Unlike an RDD checkpoint, this allows column pruning, predicate pushdown and accurate size
    statistics downstream. The files last until the enclosing `scratch_scope` exits, or otherwise
    until the application ends. `reader` is an optional session to read the result with, and
    `filed_by` is an optional partition column.
    """
    spark = reader or rows.sparkSession
    path = f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=filed_by)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent)
    return _application_folders[cache_key]
