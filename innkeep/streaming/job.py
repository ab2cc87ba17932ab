"""Write streams to the published tables with exactly-once semantics.

Each micro-batch commits its changes together with its batch ID. On restart, Spark resumes from the
checkpoint in the output directory and may replay the last batch, which is detected by its ID and
skipped. No job uses a watermark, because resent entries and payments can arrive arbitrarily late
and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innkeep.schema import SCHEMAS
from innkeep.sources.files import HadoopPath
from innkeep.sources.scratch import materialize, scratch_scope
from innkeep.sources.tables import Change, Source, Store, Target, open_store


@dataclass(frozen=True)
class StreamJob:
    """A job that streams `table` through `transform` and builds a Change per batch with `apply`.

    Spark tracks processed files for `max_file_age` and ignores files that are more than that much
    older than the newest one. Reduce it if file timestamps reflect arrival time.
    """

    name: str
    table: str
    transform: Callable[[DataFrame], DataFrame]
    apply: Callable[[Store, DataFrame], Change]
    output_mode: str = "append"
    max_file_age: str = "36500d"

    def start(
        self, store: Store, files_per_batch: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        It stops once all available data is processed, unless `every` sets a trigger interval such
        as "1 minute".
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # Rebuilding the database discards the stream's output, so it needs a new checkpoint.
        checkpoint_path = (
            f"{store.folder}/_streams/{self.name}-{store.marks.get('rebuilt', 0)}"
        )
        return (
            self.transform(
                _read_stream(store, self.table, files_per_batch, self.max_file_age)
            )
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self._publish, store))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self,
        spark: SparkSession,
        source: Source,
        target: Target,
        files_per_batch: int | None,
    ) -> Store:
        """Process all files that arrived since the last run and return the updated store."""
        store = open_store(spark, source, target)
        self.start(store, files_per_batch).awaitTermination()
        if self.name not in store.marks:
            # No input files yet. Publish an empty batch so that the output tables exist.
            empty_df = spark.createDataFrame([], SCHEMAS[self.table])
            self._publish(store, self.transform(empty_df), batch_id=-1)
        return store

    def _publish(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Even a replayed batch must be fully consumed, since that updates the state store.
            batch = materialize(batch, store.spark)
            if self.name not in store.marks or batch_id > store.marks[self.name]:
                store.publish(
                    self.apply(store, batch) | Change(marks={self.name: batch_id})
                )


def _read_stream(
    store: Store, table: str, files_per_batch: int | None, max_file_age: str
) -> DataFrame:
    path = store.plain_path(table)
    if HadoopPath(store.spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = store.spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", max_file_age).parquet(path)
