"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors scan each text twice: as written, and after normalisation removes obfuscation (see
``disguises``). Spans found in the normalised text are mapped back to the original. Offsets are in
code points, with an exclusive end. Every step is linear in the text length, and none shuffles.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8

from deckwise.llm.disguises import DIGIT_NAMES, normalise
from deckwise.llm.frames import map_texts, configure_workers

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# All detectable PII matches this pattern, even when obfuscated. Most texts don't and are skipped.
_PREFILTER_PATTERN = (
    rf"(?i)[0-9@_\[({{<]| dot |{'|'.join(DIGIT_NAMES)}|(?-i: AT |[^\x00-\x7f\xc0-\xff])"
)


class Span(NamedTuple):
    """A PII match. ``disguised`` is true if it was found only in the normalised text."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every ``(doc_id, text)`` row, including duplicates.

    Spans are sorted by start, then in ``PII_TYPES`` order, and may overlap. A null or empty text
    has none. Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [find_spans_in_batch(texts)],
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with type placeholders such as ``<EMAIL>``, and update ``n_chars``
    if present. All rows and other columns are preserved, and a null text stays null."""
    configure_workers(docs.sparkSession)
    masked = docs.withColumn(
        "text", _mask_text_column(make_valid_utf8(col("text").cast("string")))
    )
    if "n_chars" in docs.columns:
        return masked.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return masked


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, both plain and obfuscated."""
    plain_spans = set(detect_plain_spans(text))
    normalised = normalise(text)
    normalised_spans = detect_plain_spans(normalised.text) if normalised.steps else []
    mapped_spans = {
        Span(span.kind, *normalised.source_span(span.start, span.end))
        for span in normalised_spans
    }
    spans = [
        *plain_spans,
        *(span._replace(disguised=True) for span in mapped_spans - plain_spans),
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def detect_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type that pass its validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card_number),
        (
            "phone",
            _PHONE_PATTERN,
            lambda number: 9 <= sum(map(str.isdigit, number)) <= 15,
        ),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Mask spans, which must be sorted by start. Overlapping spans share the first's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each "@"; one regex would be quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_valid_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_spans_in_batch(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text, or an empty list for a null text."""
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        spans[row] = find_spans(texts[row].as_py())
    return spans


def _mask_text_column(text: Column) -> Column:
    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        spans = find_spans_in_batch(texts)
        masked_texts = [
            mask_spans(texts[row].as_py(), row_spans)
            for row, row_spans in enumerate(spans)
            if row_spans
        ]
        has_pii = pa.array([bool(row_spans) for row_spans in spans], pa.bool_())
        return pc.replace_with_mask(texts, has_pii, pa.array(masked_texts, texts.type))

    return mask_batch(text)
