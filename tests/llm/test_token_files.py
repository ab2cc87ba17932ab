"""Tests for token files: token IDs match the reference tokenizer, and the Parquet layout is correct."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innkeep.llm import word_cache
from innkeep.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from innkeep.llm.token_files import TokenLayout, read_tokens, write_tokens
from innkeep.llm.word_cache import CachedWordTokenizer
from tests.llm.corpus import ODD_TEXTS, make_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aZÉßJΣİ.,!*'|1 \t\n\x85\x1c ̌́",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@pytest.fixture(scope="module")
def cached():
    return CachedWordTokenizer(load(WORD_TOKENIZER_FILE)), load(WORD_TOKENIZER_FILE)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_cached_tokenizer_matches_full_text_encoding(cached, texts):
    cache, tokenizer = cached
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert cache.by_word
    assert cache.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_is_correct_after_full_cache_resets(cached, monkeypatch):
    (cache, tokenizer), rng = cached, random.Random(0)
    monkeypatch.setattr(word_cache, "MAX_WORDS", 50)
    for text in (generate_text(rng, 40) for _ in range(6)):
        assert cache.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trips_edge_case_rows(spark, target, name):
    rng, tokenizer = random.Random(1), load(name)
    texts = [
        *ODD_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, n, "south") for n in range(80)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, *rows[:12], (None, "a")]), "part", "ids", "offset"
    )
    write_tokens(docs_df, target, resolve_tokenizer_path(name), end_id=2)
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert_same_rows(collect_rows(read_tokens(spark, target)), expected)


@pytest.mark.parametrize(
    "encoding, stored",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, target, encoding, stored
):
    rng = random.Random(2)
    docs_df = make_df(spark, [(n, generate_text(rng, 100)) for n in range(1200)])
    layout = TokenLayout(encoding, row_group_bytes=4096, page_rows=4)
    write_tokens(
        docs_df, target, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2, layout
    )

    files = [pq.ParquetFile(path) for path in sorted(target.glob("tokens/*.parquet"))]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == list(
        range(1200)
    )
    assert max(file.num_row_groups for file in files) > 2
    ids_metadata = files[0].metadata.row_group(0).column(4)
    assert (
        stored in ids_metadata.encodings
        and ids_metadata.has_column_index
        and ids_metadata.has_offset_index
    )

    tokens_df = read_tokens(spark, target)
    assert "EqualTo(doc_id,77)" in get_physical_plan(tokens_df.filter("doc_id = 77"))
    assert "ids:array" not in get_physical_plan(
        tokens_df.select("doc_id", "start", "n_tokens")
    )
