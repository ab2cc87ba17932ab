"""Test the production queries and the pipeline on sample, synthetic and empty tables."""

import hashlib
import random
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from innkeep.llm import definitions, queries
from innkeep.llm.__main__ import main
from innkeep.llm.pieces import decode_pieces, load_piece_model
from tests.llm.corpus import (
    ODD_TEXTS,
    make_near_duplicate,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_privacy import reference_spans
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    run_in_parallel,
)

EXPECTED_SCHEMAS = {
    queries.similar_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,"
    "bits_per_byte:double",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string,n_term:bigint",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.source_mix: "doc_id:bigint,domain:string,lang:string,source:string,epoch:int,"
    "draw:bigint,n_tokens:bigint,n_taken:bigint",
    queries.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.similar_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.sampled_pieces: "doc_id:bigint,piece_ids:array<int>,n_pieces:bigint,lossless:boolean",
    queries.token_index: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_chars:bigint,"
    "piece_ids:array<int>,n_pieces:bigint,lossless:boolean",
}


def run_all_queries(spark, data_dir):
    def run_query(query):
        result_df = query(spark, data_dir)
        assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        return result_df.collect()

    futures = run_in_parallel(run_query, EXPECTED_SCHEMAS)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result(spark, sample):
    return run_all_queries(spark, sample)


@pytest.fixture(scope="module")
def empty_result(spark, tmp_path_factory):
    return run_all_queries(spark, write_corpus(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def documents(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(empty_result, query):
    assert empty_result(query) == []


@pytest.mark.parametrize("query", [queries.similar_documents, queries.nearest_vectors])
def test_query_matches_reference_sql(result, sample, query):
    _, expected = run_sql(sample, getattr(definitions, query.__name__.upper()))
    assert_same_rows(map(tuple, result(query)), expected)


def test_language_accuracy_on_held_out_documents(result, documents):
    rows = result(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(documents) and sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_accuracy_on_held_out_documents(result, sample):
    rows_by_id = {row.doc_id: row for row in result(queries.document_quality)}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = pq.read_table(sample / "labels.parquet").to_pylist()
    labelled = ((rows_by_id[label["doc_id"]], label) for label in labels)
    held_out = [(row, label) for row, label in labelled if row.held_out]
    assert sum(
        row.predicted == label["quality"] for row, label in held_out
    ) >= 0.9 * len(held_out)


def test_pii_spans_and_checksums_match_reference(result, documents):
    rows = result(queries.personal_data)
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(documents[row.doc_id]["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and sum(row[1:5]) == len(spans)


def test_shard_checksums_match_documents(result, documents):
    rows = result(queries.document_shards)
    texts = {
        doc_id: document["text"].encode() for doc_id, document in documents.items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )


def test_mix_token_count_equals_corpus_size(result, documents):
    total_words = sum(len(document["text"].split()) for document in documents.values())
    rows = result(queries.source_mix)
    assert sum(row.n_taken for row in rows) == total_words
    assert sum(row.n_taken for row in rows if row.domain == "long_form") == round(
        0.4 * total_words
    )


def test_token_index_matches_reference_tokenizer(result, documents):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    )
    expected, offset = [], 0
    for doc_id in sorted(documents):
        ids = [
            *tokenizer.encode(documents[doc_id]["text"], add_special_tokens=False).ids,
            2,
        ]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_same_rows(map(tuple, result(queries.token_index)), expected)


def test_pipeline_output_is_deduplicated(result, documents):
    rows = result(corpus_pipeline.run)
    texts = {documents[row.doc_id]["text"] for row in rows}
    assert len(documents) / 2 < len(rows) == len(texts) and all(
        row.lossless for row in rows
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("query", [queries.source_mix, queries.nearest_vectors])
def test_lost_shuffle_output_is_recomputed_deterministically(spark, sample, query):
    result_df = query(spark, sample)
    expected = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    assert_same_rows(collect_rows(result_df), expected)


def test_cli_writes_shards_and_query_result(spark, sample, documents, tmp_path):
    main(
        [
            "document_shards",
            str(sample),
            f"{tmp_path}/listing",
            "--target",
            f"{tmp_path}/shards",
        ]
    )
    for output_dir in ("listing", "shards"):
        assert spark.read.parquet(f"{tmp_path}/{output_dir}").count() == len(documents)


def test_each_stage_handles_edge_case_rows(spark):
    rng = random.Random(1)
    clean_texts = {
        n: generate_text(rng, 150, ["north", "south"][n % 2]) for n in range(40)
    }
    # The email address is synthetic.
    texts = clean_texts | {
        50: clean_texts[0],
        51: make_near_duplicate(rng, clean_texts[1], 1),
        52: "ska a@mail.example tor",
    }
    rows = [
        (n, text, ["north", "south"][n % 2], f"s{n % 3}", 0)
        for n, text in texts.items()
    ]
    rows += [*enumerate(ODD_TEXTS[:4], start=60), rows[2], (None, "la mi ra")]
    rows.append((70, generate_text(rng, 20, "east")))
    docs = with_conflicting_columns(
        make_df(spark, rows), "score", "domain", "spans", "epoch", "piece_ids"
    )

    def run_stage(name):
        output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
        if name == "sentencepiece":
            model = load_piece_model(
                queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
            )
            return collect_rows(decode_pieces(output_df, model), "doc_id", "decoded")
        assert output_df.dtypes == docs.dtypes[:5]
        return collect_rows(output_df, "doc_id", "text")

    futures = run_in_parallel(run_stage, dict(corpus_pipeline.STAGES))
    language_filtered, deduplicated, masked, mixed, decoded = (
        future.result() for future in futures.values()
    )
    input_rows = [row[:2] for row in rows]
    assert_same_rows(
        language_filtered,
        [row for row in input_rows if row[1] not in ODD_TEXTS and row[0] != 70],
    )
    assert_same_rows(
        deduplicated, {row for row in input_rows if row[0] not in (50, 51, None)}
    )
    assert_same_rows(
        masked, [(52, "ska [EMAIL] tor") if row[0] == 52 else row for row in input_rows]
    )
    eligible_rows = {
        row for row in input_rows if row[0] is not None and (row[1] or "").split()
    }
    assert set(mixed) < eligible_rows and 0.8 * 42 <= len(mixed) == len(set(mixed))
    assert_same_rows(decoded, input_rows)
