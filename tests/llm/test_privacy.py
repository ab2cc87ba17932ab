"""Test redaction of PII and of the terms that disclose it. All personal data here is synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from innkeep.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    find_identifiers,
    replace_spans,
)
from innkeep.llm.privacy import sanitize
from tests.llm.corpus import ODD_TEXTS, make_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

CARD = "4111111111111111"
FRAGMENTS = [
    *"a@.-+ (é",
    "1",
    "25",
    "256",
    "1.2",
    "b@c.d",
    "007",
    CARD,
    "+4 (2)",
    "1.2.3.4",
]


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_spans(text):
    def extract_digits(match):
        return "".join(filter(str.isdigit, match))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 < len(d := extract_digits(m)) < 20 and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    spans = find_identifiers(text)
    assert [span[:3] for span in spans] == reference_spans(text)
    assert not spans or re.search(PII_PREFILTER_PATTERN, text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 to ada.q@mail.example.", "😀 to [EMAIL]."),
        ("10.0.0.255 or 10.0.0.256", "[IP] or 10.0.0.256"),
        ("4111-1111-1111-1111, 4111111111111112", "[CARD], 4111111111111112"),
        ("+1 (000) 555-0100; +1 555", "[PHONE]; +1 555"),
        ("root@10.0.0.1!", "[EMAIL]!"),
        pytest.param(
            *["a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1"] * 2, id="long_runs"
        ),
    ],
)
def test_masks_only_valid_identifiers(text, expected):
    assert replace_spans(text, find_identifiers(text)) == expected


@pytest.mark.parametrize(
    "options, seen_once", [({}, "[REMOVED]"), ({"min_texts": 2}, "Thornbury")]
)
def test_disclosing_terms_are_generalized_or_removed(spark, options, seen_once):
    texts = [
        "write to Quillfeather of Zyxton at Ada@mail.example",
        "to ada@mail.example, of ZYXTON: write Quillfeather",
        "Thornbury at bo@mail.example",
        "Thornbury at bo@mail.example",
        *(f"write quite a lot of it to number {n} at once" for n in range(30)),
    ]
    docs = make_df(spark, enumerate(texts))
    sanitized_by_id = dict(
        collect_rows(sanitize(docs, **options), "doc_id", "sanitized")
    )
    assert [sanitized_by_id[n] for n in range(len(texts))] == [
        "write to Qui* of [REMOVED] at [EMAIL]",
        "to [EMAIL], of [REMOVED]: write Qui*",
        f"{seen_once} at [EMAIL]",
        f"{seen_once} at [EMAIL]",
        *texts[4:],
    ]


@pytest.mark.usefixtures("either_scale")
def test_name_is_removed_regardless_of_distance_from_email(spark):
    filler = "and so on " * 200
    far_template = f"Dear {{}}, {filler}yours, {{}}"
    near_template = f"Dear {{}}, yours, {{}} {filler}"
    # One name is always far from its email address; the other is near it in one of four letters.
    letters = [
        *((far_template + "!" * n, "Zyxton", "ada@mail.example") for n in range(3)),
        *((far_template + "!" * n, "Thornbury", "bo@mail.example") for n in range(3)),
        (near_template, "Thornbury", "bo@mail.example"),
    ]
    non_pii_texts = [far_template.format("all", n) for n in range(40)]
    pii_texts = [template.format(name, email) for template, name, email in letters]
    masked = [template.format("[REMOVED]", "[EMAIL]") for template, _, _ in letters]
    sanitized_df = sanitize(make_df(spark, enumerate(pii_texts + non_pii_texts)))
    assert_same_rows(
        collect_rows(sanitized_df, "doc_id", "sanitized"),
        list(enumerate(masked + non_pii_texts)),
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("least", [1, 2])
def test_term_spans_match_reference_cooccurrence_counts(spark, least):
    rng, threshold = random.Random(1), 0.6
    documents = [generate_text(rng, 12).split() for _ in range(240)]
    for words in documents[:120]:
        person = rng.choice([0, 0, 0, rng.randrange(9)])
        words.insert(rng.randrange(12), f"p{person}@mail.example")
        words.insert(rng.randrange(12), rng.choice([f"{person}name", f"ska{person}"]))
    documents += documents[:15]

    def extract_terms(words):
        return {
            term for word in words if "@" not in word for term in (word, word[:3] + "*")
        }

    cooccurrences = defaultdict(list)
    for words in documents:
        for email in (word for word in words if "@" in word):
            for term in extract_terms(words):
                cooccurrences[email, term].append(tuple(words))

    def discloses(entity, term):
        prior = sum(entity in words for words in documents) / len(documents)
        posterior = len(cooccurrences[entity, term]) / sum(
            term in extract_terms(words) for words in documents
        )
        return math.log(posterior / prior) / -math.log(prior) > threshold

    risky_pairs = {
        pair
        for pair, texts in cooccurrences.items()
        if len(set(texts)) >= least and discloses(*pair)
    }
    expected = [
        (
            n,
            [
                w
                for w in words
                if any((e, t) in risky_pairs for e in words for t in extract_terms([w]))
            ],
        )
        for n, words in enumerate(documents)
    ]
    docs = make_df(spark, enumerate(map(" ".join, documents)))
    actual = [
        (
            row.doc_id,
            [
                row.text[span.start : span.end]
                for span in row.spans
                if span.kind == "term"
            ],
        )
        for row in sanitize(docs, threshold, min_texts=least).collect()
    ]
    assert sum(bool(words) for _, words in expected) > 10
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("least, name", [(1, "[REMOVED]"), (2, "n{}")])
def test_preserves_all_edge_case_rows(spark, least, name):
    contact_list = " ".join(f"n{n} u{n}@mail.example" for n in range(3000))
    rows = [(None, text) for text in [*ODD_TEXTS, contact_list, contact_list]]
    docs = with_conflicting_columns(
        make_df(spark, rows), "row", "digest", "risky", "Spans", "a.b"
    )
    sanitized_df = sanitize(docs, min_texts=least)
    assert sanitized_df.columns[5:] == [
        "row",
        "digest",
        "risky",
        "a.b",
        "spans",
        "sanitized",
    ]
    masked = " ".join(f"{name.format(n)} [EMAIL]" for n in range(3000))
    expected = [(text, "clash") for text in [*ODD_TEXTS, masked, masked]]
    assert_same_rows(collect_rows(sanitized_df, "sanitized", "digest"), expected)
