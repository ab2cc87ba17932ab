"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from innkeep.llm import jaccard
from innkeep.llm.arrays import lengths_to_offsets
from innkeep.llm.divide_skip import InvertedIndex, merge_skip
from innkeep.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_groups,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    make_near_duplicate,
    make_df,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

SETS_STRATEGY = st.lists(st.sets(st.integers(0, 24)), min_size=1, max_size=14)


def brute_force_components(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return [
        (a, len(shingles[a]), component_id, degree)
        for a, (degree, component_id) in find_connected_components(
            shingles, edges
        ).items()
    ]


def make_duplicate_clusters(seed):
    """Generate rows for near-duplicate detection.

    Includes near-duplicates of varying similarity, a chain of successive edits, many exact
    duplicates, documents that share boilerplate, and edge-case texts.
    """
    rng = random.Random(seed)
    boilerplate, hot_text, chain_text = (
        generate_text(rng, 25),
        generate_text(rng, 120),
        generate_text(rng, 100),
    )
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "One TWO",
        "one\ttwo",
        "É b",
        "é b",
        "one two three",
    ]
    texts += [
        make_near_duplicate(rng, hot_text, rng.randrange(5)) for _ in range(70)
    ] + [hot_text] * 60
    texts += [chain_text := make_near_duplicate(rng, chain_text, 1) for _ in range(25)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    for original in (
        generate_text(rng, rng.choice([8, 40, 300, 3000])) for _ in range(15)
    ):
        texts += [
            make_near_duplicate(rng, original, rng.choice([0, 1, 3, 7]))
            for _ in range(3)
        ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@given(SETS_STRATEGY, st.integers(1, 8))
def test_merge_skip_counts_match_full_scan(posting_lists, threshold):
    counts = Counter(doc_id for postings in posting_lists for doc_id in postings)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        merge_skip([sorted(postings) for postings in posting_lists], threshold, 25)
        == expected
    )


@given(SETS_STRATEGY, st.sets(st.integers(0, 30)), st.randoms())
def test_divide_skip_finds_documents_meeting_min_overlap(term_sets, query, rng):
    terms = np.array([term for term_set in term_sets for term in term_set], np.int64)
    index = InvertedIndex(
        terms, lengths_to_offsets([len(term_set) for term_set in term_sets])
    )
    start = rng.randrange(len(term_sets))
    min_overlaps = {
        n: rng.randint(1, 5) for n in range(start, rng.randint(start, len(term_sets)))
    }
    actual = index.search(
        np.array(list(query), np.int64), start, np.array([*min_overlaps.values()])
    )
    assert list(actual) == [
        n
        for n, min_overlap in min_overlaps.items()
        if len(term_sets[n] & query) >= min_overlap
    ]


def test_groups_match_brute_force_with_default_settings(spark):
    rows = make_duplicate_clusters(seed=1)
    assert_same_rows(
        collect_rows(find_jaccard_groups(make_df(spark, rows))),
        brute_force_components(rows, 5, "0.8"),
    )


@pytest.mark.usefixtures("at_scale")
def test_hot_shingles_and_split_blocks_preserve_all_edges(spark):
    rows = make_duplicate_clusters(seed=2)
    groups_df = find_jaccard_groups(
        make_df(spark, rows), 4, 0.85, block_documents=8, sample_every=2
    )
    assert_same_rows(collect_rows(groups_df), brute_force_components(rows, 4, "0.85"))


@pytest.mark.usefixtures("at_scale")
def test_components_match_brute_force_without_edge_counts(spark):
    rows = make_duplicate_clusters(seed=3)
    components_df = find_jaccard_components(make_df(spark, rows), block_documents=4)
    assert_same_rows(
        collect_rows(components_df),
        [row[:3] for row in brute_force_components(rows, 5, "0.8")],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_search(spark, monkeypatch):
    text = generate_text(random.Random(4), 60)
    original_search = jaccard._searched
    row_counts = []

    def search_spy(cells, ratio):
        row_counts.append(cells.count())
        return original_search(cells, ratio)

    monkeypatch.setattr(jaccard, "_searched", search_spy)
    docs = make_df(spark, [(n, f"{text} tail{n}") for n in range(1000)])
    components_df = find_jaccard_components(docs, block_documents=20)
    assert collect_rows(components_df, "component_id") == [(0,)] * 1000
    assert sum(row_counts) == jaccard.DEALS * 1000


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    words = [f"w{n}" for n in range(24)]
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (4, below_threshold),
    ]
    rows += [(6, None), (7, None), (8, "a"), (8, "b"), (None, below_threshold)]
    docs = with_conflicting_columns(
        make_df(spark, rows), "id", "size", "component_id", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, at_threshold), (4, below_threshold), (6, None), (7, None), (8, "b")]
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)
