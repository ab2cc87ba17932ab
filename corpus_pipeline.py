"""Preprocess raw documents into SentencePiece token ids for training.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

FOLDER contains `documents.parquet`. Each stage's output is materialized to the cluster's shared
storage, so no stage is recomputed when an executor is lost.

Every stage processes the full text, drops columns outside the document schema, and returns empty
output for empty input. Nulls and duplicate rows pass through unless the stage documents otherwise.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.jaccard import drop_near_duplicates
from innkeep.llm.language import identify_languages, train_language_model
from innkeep.llm.mixing import plan_mix
from innkeep.llm.pieces import encode_pieces, load_piece_model
from innkeep.llm.privacy import sanitize
from innkeep.llm.queries import (
    PIECE_MODEL_FILE,
    DEFAULT_RECIPE,
    table,
    resolve_tokenizer_path,
    with_domain,
)
from innkeep.llm.rows import deduplicate_by_id, materialize_and_cleanup
from innkeep.session import build_session
from innkeep.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
# Text in a trained language scores 2 to 5 bits per byte; text in an unseen script scores about 20.
MAX_BITS_PER_BYTE = 10
# Limit to one epoch so that upsampling does not reintroduce duplicates after deduplication.
MIX_RECIPE = replace(DEFAULT_RECIPE, share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a language learned from the `lang` labels; set `lang` to the prediction.

    Drops texts that are null, contain no letters, fit no known language, or whose top language is
    less likely than all the others combined.
    """
    predictions_df = identify_languages(
        docs.select(*COLUMNS), train_language_model(docs)
    )
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    return (
        predictions_df.filter(is_known)
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Texts without words are all kept. Rows with a null id are dropped, and each id is kept once.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), words=5, threshold=0.8)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII identifiers and the words that disclose them. No rows are dropped."""
    n_chars = F.when(F.size("spans") > 0, F.length("sanitized")).otherwise(
        F.col("n_chars")
    )
    masked_columns = {"text": F.col("sanitized"), "n_chars": n_chars}
    return sanitize(docs.select(*COLUMNS)).withColumns(masked_columns).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents sampled by `MIX_RECIPE`, each once and untruncated.

    A null language or source forms its own stratum. Rows without words or an id are never sampled.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS), "doc_id")
    sampled_ids_df = plan_mix(with_domain(docs), MIX_RECIPE).select("doc_id")
    return docs.join(sampled_ids_df.hint("shuffle_hash"), "doc_id", "left_semi")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with sampled SentencePiece ids. Null text yields null ids."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    return encode_pieces(docs.select(*COLUMNS), model).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final output is kept on disk."""

    def run_stages() -> DataFrame:
        docs = table(spark, sf_dir, "documents")
        *intermediate_stages, (_, final_stage) = STAGES
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_cleanup(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into piece ids for training."
    )
    parser.add_argument("folder", help="where documents.parquet lies")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
