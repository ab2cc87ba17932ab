"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range of code points in a text, and its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalize_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalize_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalize_card(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        digits
        if sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        else None
    )


def _normalize_phone(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 9 <= len(digits) <= 15 else None


# Regex and normalizer for each PII type; the normalizer returns None for an invalid match. Optional
# suffixes let a failed candidate consume its whole run of characters, keeping the search linear.
PII_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], str | None]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalize_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _normalize_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalize_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone),
}
# Text that does not match this pattern cannot contain an identifier.
PII_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|\+[0-9]|[0-9](\.[0-9]+){3}|[0-9]([ -]?[0-9]){12}"
)


def find_identifiers(text: str) -> list[Span]:
    """Return each PII type's leftmost matches that pass validation, ordered by type then start."""
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, normalize) in PII_DETECTORS.items()
        for match in pattern.finditer(text)
        if normalize(match[0])
    ]


def entity(text: str, span: Span) -> str:
    """Return an identifier's canonical entity key, independent of spacing and case."""
    _, normalize = PII_DETECTORS[span.kind]
    return f"{span.kind}:{normalize(text[span.start : span.end])}"


def replace_spans(text: str, spans: list[Span]) -> str:
    """Replace the spans. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
