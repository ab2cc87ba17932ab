"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A token directory contains two tables:

- `tokens`: one row per document with `doc_id`, `part`, `offset`, `n_tokens` and `ids`, sorted by
  `doc_id` across all files. Row groups and pages are small and have statistics and page indexes,
  so a filter on `doc_id` reads only a few pages. Counting tokens does not read `ids`.
- `parts`: one row per file with the total number of token ids in all preceding files. It is
  written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innkeep.llm.arrays import to_list_array, flatten_lists
from innkeep.llm.rows import column, deduplicate_by_id, session_setting, to_valid_utf8
from innkeep.llm.word_cache import CachedWordTokenizer
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import with_running_aggregates, total

# Keep Arrow batches small: each task sorts, caches words and buffers a row group at the same time.
BATCH_BYTES = 4 << 20
_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings: token id encoding, text per file, and row group and page sizes."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    file_text_bytes: int = 256 << 20
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 128

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes all integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str | os.PathLike,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document with a `tokenizers` file, append `end_id`, and write a new directory.

    A null or empty text produces only `end_id`. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input produces empty tables.
    """
    spark = docs.sparkSession
    path = os.fspath(path)
    options = layout.options()
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    input_df = docs.select(
        column(text_column).cast("string").alias("text"),
        column(id_column).cast("bigint").alias("doc_id"),
    )
    text_bytes = input_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = max(
        spark.sparkContext.defaultParallelism, text_bytes // layout.file_text_bytes + 1
    )
    sorted_docs = deduplicate_by_id(input_df, "doc_id").repartitionByRange(
        num_files, "doc_id"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id")
    tokens = sorted_docs.select(
        to_valid_utf8("text"), "doc_id", F.spark_partition_id()
    ).mapInArrow(
        lambda batches: _encode_batches(batches, tokenizer_json.value, end_id),
        _TOKENS_SCHEMA,
    )
    with session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    ):
        tokens.write.options(**options).parquet(f"{path}/tokens")

    written_tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    part_sizes = written_tokens.groupBy(F.lit(True).alias("all"), "part").agg(
        F.sum("n_tokens").alias("n")
    )
    end_offsets = with_running_aggregates(
        part_sizes, ["all"], ["part"], end=total(F.col("n"))
    )
    end_offsets.selectExpr("part", "end - n AS ids_before").write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` per document."""
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{os.fspath(path)}/tokens")
    parts = spark.read.schema("part int, ids_before bigint").parquet(
        f"{os.fspath(path)}/parts"
    )
    joined = lookup_join(tokens, parts, "part")
    return joined.selectExpr(
        "doc_id", "ids_before + offset AS start", "n_tokens", "ids"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, tokens_written = None, 0
    for batch in batches:
        encoder = encoder or CachedWordTokenizer(Tokenizer.from_str(tokenizer_json))
        texts, doc_ids, partition_ids = batch.columns
        ids, offsets = flatten_lists(encoder.encode(texts))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "part": partition_ids,
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)
    del encoder
    pa.default_memory_pool().release_unused()
