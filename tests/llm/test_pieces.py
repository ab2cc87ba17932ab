"""Test subword sampling: segmentation distribution, determinism and encode/decode round trips."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from innkeep.llm import lattice
from innkeep.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from innkeep.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.corpus import ODD_TEXTS, make_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        prefix_ids = (processor.piece_to_id(text[:end].replace(" ", "▁")),)
        if end == 1 and processor.is_unknown(*prefix_ids):
            prefix_ids = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        if not processor.is_unknown(prefix_ids[0]):
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("there in", 0.2), ("für\n🫠 a", 0), ("что  он", 0.1)]
)
def test_sampled_segmentations_match_exact_distribution(model, library, text, alpha):
    weights = {
        ids: math.exp(alpha * model.log_chances[list(ids)].sum())
        for ids in enumerate_segmentations(library, " " + text)
    }
    num_samples = 20_000
    encoded = model.encode(
        pa.array([text] * num_samples), np.arange(num_samples) << 32, alpha
    )
    observed = Counter(map(tuple, encoded.to_pylist()))
    assert len(observed) > 5 and observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a<s>\n"), min_size=1, max_size=6))
def test_encoding_round_trips_and_is_independent_of_batch_position(model, texts):
    texts, seeds = pa.array(texts, pa.string()), np.arange(len(texts)) << 32
    ids = model.encode(texts, seeds, 0.1)
    assert model.decode(ids).cast(pa.string()) == texts
    assert model.encode(texts[-1:], seeds[-1:], 0.1) == ids[-1:]


@pytest.mark.parametrize("limit, value", [("WINDOW_BYTES", 7), ("LONG_STRETCH", 0)])
def test_ids_are_independent_of_chunking(model, monkeypatch, limit, value):
    rng = random.Random(3)
    texts = pa.array(
        [
            generate_text(rng, 50, "east"),
            "",
            "a🫠ø  b",
            None,
            generate_text(rng, 50),
            "e" * 99,
        ]
    )
    expected = model.encode(texts, np.arange(len(texts)), 0.2)
    monkeypatch.setattr(lattice, limit, value)
    assert model.encode(texts, np.arange(len(texts)), 0.2) == expected


def test_ids_depend_on_key_and_seed_but_not_on_partitions(spark, model, library):
    text = generate_text(random.Random(1), 80, "south")
    rows = [(key, text) for key in [*range(20), 3, None]]
    baseline, repartitioned, reseeded = (
        collect_rows(
            encode_pieces(make_df(spark, rows, partitions=n), model, seed=seed),
            "piece_ids",
        )
        for n, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert_same_rows(baseline, repartitioned)
    assert len({tuple(ids) for (ids,) in baseline + reseeded}) == 42
    assert all(library.decode(ids) == text for (ids,) in baseline)


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *ODD_TEXTS,
        " lead ▁ <s> trail  ",
        " " * 5000,
        generate_text(random.Random(2), 150_000),
    ]
    docs = with_conflicting_columns(
        make_df(spark, enumerate(texts)), "n_pieces", "decoded", "_1"
    )
    decoded_df = decode_pieces(encode_pieces(docs, model), model)
    assert "Exchange" not in get_physical_plan(decoded_df)
    rows = decoded_df.collect()
    assert_same_rows(((row.doc_id, row.decoded) for row in rows), enumerate(texts))
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or ()) for row in rows
    )


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, model, library):
    ids = [1, *library.encode("hi"), 2, -1, 10**12, None, library.piece_to_id("<0xFF>")]
    df = spark.createDataFrame([(ids,)], "piece_ids array<bigint>")
    assert decode_pieces(df, model).first().decoded == "hi" + "�" * 4
