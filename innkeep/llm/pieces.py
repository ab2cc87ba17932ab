"""Deterministic, lossless SentencePiece tokenization with subword sampling (Kudo, 2018)."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from innkeep.llm.arrays import to_list_array, lengths_to_offsets, to_utf8_bytes
from innkeep.llm.lattice import PieceLattice
from innkeep.llm.rows import add_columns, column, to_valid_utf8

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class PieceModel:
    """A SentencePiece vocabulary: each id's bytes and log probability, plus the piece lattice."""

    def __init__(
        self, piece_bytes: list[bytes], log_probs: np.ndarray, lattice: PieceLattice
    ):
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.log_chances = log_probs
        self.lattice = lattice

    def encode(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Tokenize each text after adding the standard prefix space. Empty texts yield no pieces."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        ids = to_list_array(
            *self.lattice.sample(
                *to_utf8_bytes(prefixed), seeds, alpha * self.log_chances
            )
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        piece_bytes = self.spellings.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = lengths_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
        joined = pc.binary_join(
            to_list_array(piece_bytes.fill_null("�".encode()), offsets), b""
        )
        without_prefix = pc.binary_replace_slice(joined, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(joined, " "), without_prefix, joined)
        return pc.if_else(ids.is_valid(), texts, None)


def load_piece_model(path: str | os.PathLike) -> PieceModel:
    """Load a SentencePiece model file. Byte fallback is required to keep encoding lossless.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the
    pieces, so BPE probabilities are derived from the vocabulary order using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=os.fspath(path))
    piece_bytes, byte_to_id, piece_to_id = [], {}, {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            byte_to_id[piece_bytes[-1]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_to_id[piece.replace(SPACE_MARK, " ")] = piece_id
            piece_bytes.append(piece.replace(SPACE_MARK, " ").encode())
    if len(byte_to_id) < 256:
        raise ValueError(f"{path} has no byte fallback")

    ids = list(piece_to_id.values())
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == np.round(scores)).all():
        inverse_ranks = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(inverse_ranks / inverse_ranks.sum())
    log_probs = np.full(len(model), scores.min())
    log_probs[ids] = scores
    # A character with no single-character piece is always encoded with byte fallback.
    vocab = {
        piece.encode(): i
        for piece, i in piece_to_id.items()
        if all(c in piece_to_id for c in piece)
    }
    lattice = PieceLattice(
        vocab, [byte_to_id[byte] for byte in sorted(byte_to_id)], len(model)
    )
    return PieceModel(piece_bytes, log_probs, lattice)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `piece_ids`, their count `n_pieces`, and `lossless` (whether they decode to the text).

    A segmentation is sampled in proportion to its probability raised to `alpha`: 0 samples
    uniformly, and a large value selects only the most likely ones. Sampling depends only on the
    text, the row's key and `seed`, so task retries and duplicate rows produce the same ids. A null
    key is treated like any other key. Texts are not normalized or truncated. Empty texts yield no
    pieces, and null texts yield null ids. Existing columns with the output names are replaced.
    """
    seeds = F.xxhash64(F.lit(seed), column(key_column).cast("string"))
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    encode = partial(_encode_batch, model, alpha)
    return add_columns(docs, [to_valid_utf8(text_column), seeds], encode, schema)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column, which is null for null ids.

    Control ids decode to an empty string. Out-of-vocabulary ids and invalid UTF-8 bytes decode to
    the Unicode replacement character.
    """
    ids = column(ids_column).cast("array<bigint>")
    decoded_df = add_columns(
        df, [ids], lambda ids: [model.decode(ids)], "decoded binary"
    )
    return decoded_df.withColumn("decoded", to_valid_utf8("decoded"))


def _encode_batch(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: pa.Array
) -> list[pa.Array]:
    ids = model.encode(texts, np.asarray(seeds), alpha)
    lossless = pc.equal(model.decode(ids), texts.cast(pa.binary())).fill_null(True)
    return [ids, ids.value_lengths().fill_null(0), lossless]
