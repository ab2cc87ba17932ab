"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.arrays import flatten_lists
from innkeep.llm.identifiers import PII_DETECTORS
from innkeep.llm.jaccard import find_jaccard_groups
from innkeep.llm.language import identify_languages, train_language_model
from innkeep.llm.mixing import MixRecipe, plan_mix
from innkeep.llm.pieces import encode_pieces, load_piece_model
from innkeep.llm.privacy import sanitize
from innkeep.llm.quality import train_quality_model, score_quality
from innkeep.llm.rows import map_slices
from innkeep.llm.search import top_k
from innkeep.llm.sharding import compute_shard_id, write_shards
from innkeep.llm.token_files import read_tokens, write_tokens
from innkeep.llm.vector_dedup import find_embedding_groups
from innkeep.sources.scratch import new_output_path

DirPath = str | os.PathLike

NUM_SHARDS = 24
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Documents with at least this many characters belong to the long-form domain.
LONG_FORM_MIN_CHARS = 4000
DEFAULT_RECIPE = MixRecipe(
    levels=("domain", "lang", "source"),
    weights={("short_form",): 3, ("long_form",): 2, ("*", "en"): 3},
    max_epochs=2,
)


def table(spark: SparkSession, folder: DirPath, name: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder)}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: DirPath | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add `domain`, the top level of the data mix, which balances long and short documents."""
    is_long = F.length("text") >= LONG_FORM_MIN_CHARS
    return docs.withColumn(
        "domain", F.when(is_long, "long_form").otherwise("short_form")
    )


def similar_documents(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_jaccard_groups(
        table(spark, folder, "documents"), words=4, threshold=0.85
    )


def document_languages(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, folder, "documents").select(
        "doc_id", _is_held_out(2, 4), "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def personal_data(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Report the redacted spans of each document, without including the PII itself."""
    sanitized_df = sanitize(table(spark, folder, "documents").select("doc_id", "text"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitized_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("bigint").alias("n_term"),
    )


def document_shards(
    spark: SparkSession, folder: DirPath, target: DirPath | None = None
) -> DataFrame:
    """Write the documents to 24 shards and return each one's location, plus its shard out of 25."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return write_shards(docs, target or new_output_path(spark), NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard_id(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix weighted by `DEFAULT_RECIPE`."""
    plan = plan_mix(with_domain(table(spark, folder, "documents")), DEFAULT_RECIPE)
    level_cols = (
        F.col("leaf")[i].alias(level) for i, level in enumerate(DEFAULT_RECIPE.levels)
    )
    return plan.select("doc_id", *level_cols, "epoch", "draw", "n_tokens", "n_taken")


def document_quality(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = table(spark, folder, "documents").select(
        "doc_id", _is_held_out(1, 3), "text"
    )
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = train_quality_model(docs, labels.filter(~_is_held_out(1, 3)))
    scored_df = score_quality(docs, model).drop("text")
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Return the top five inner-product matches for each vector whose id is a multiple of 50."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256)


def similar_vectors(spark: SparkSession, folder: DirPath) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return find_embedding_groups(table(spark, folder, "embeddings"), threshold=0.9)


def sampled_pieces(
    spark: SparkSession, folder: DirPath, tokenizer_dir: DirPath | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it is lossless."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    ).drop("text")


def token_index(
    spark: SparkSession,
    folder: DirPath,
    target: DirPath | None = None,
    tokenizer_dir: DirPath | None = None,
) -> DataFrame:
    """Write the documents to token files and return each document's offset, length and checksum."""
    target = target or new_output_path(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        table(spark, folder, "documents"), target, tokenizer_path, EOS_TOKEN_ID
    )
    tokens = read_tokens(spark, target).select("ids", "doc_id", "start", "n_tokens")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_slices(tokens, _with_checksums, schema)


def _is_held_out(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _with_checksums(lists: pa.Array, *others: pa.Array) -> list:
    ids, offsets = flatten_lists(lists)
    ids = ids.astype("<u4")
    return [*others, [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)]]
