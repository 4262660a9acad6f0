"""Test detection and masking of plain and obfuscated PII. All identifiers are synthetic."""

import hashlib
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckwise.llm.disguises import normalise
from deckwise.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    mask_spans,
    mask_personal_data,
    find_spans_in_batch,
)
from deckwise.llm.queries import personal_data_spans, read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import find_plain_identifiers
from tests.llm.builders import documents, make_edge_case_rows

deterministic_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)
PLAIN_FRAGMENTS = [
    *"a@@..+- (0🃏",
    "25",
    "256",
    "a@b.c",
    "1.2.3",
    "4111111111111111",
    "+1 555 0100",
]
OBFUSCATED_FRAGMENTS = [
    *".＠．",
    "jo",
    "org",
    " at ",
    " AT ",
    " dot ",
    "[at]",
    "(.)",
    "one ",
    "plus ",
]


@deterministic_settings
@given(st.lists(st.sampled_from(PLAIN_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_patterns(text):
    assert {
        span[:3] for span in find_spans(text) if not span.disguised
    } == find_plain_identifiers(text)


@deterministic_settings
@given(st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=15).map("".join))
def test_prefilter_misses_no_spans_and_source_offsets_are_ordered(text):
    assert find_spans_in_batch(pa.array([text])) == [find_spans(text)]
    normalised = normalise(text)
    source_spans = [
        normalised.source_span(pos, pos + 1) for pos in range(len(normalised.text))
    ]
    assert source_spans == sorted(source_spans)
    assert all(0 <= start < end <= len(text) for start, end in source_spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] mail [dot] example"),
        ("email", "jo dot doe at mail dot example"),
        ("email", "jo.doe(ät)mail{punkt}example"),
        ("email", "jo AT mail.example"),
        ("email", "jо@mаil.exаmple"),
        ("email", "ｊｏ＠ｍａｉｌ．ｅｘａｍｐｌｅ"),
        ("email", "ﬁ​n­n‍@mail.example"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "FOUR 111-one-one-one-one 1111 111 one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one, five five five, five five five, zero one zero zero"),
        ("phone", "＋𝟏 555–555–0100"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguised):
    prefix = "🃏 oﬃce​, one (dot) more: "
    suffix = "; bye"
    text = prefix + disguised + suffix
    assert (kind, len(prefix), len(prefix + disguised), True) in find_spans(text)
    assert mask_spans(text, find_spans(text)) == f"{prefix}<{kind.upper()}>{suffix}"


def test_masks_adjacent_numeric_identifiers_separately():
    text = "+1 (555) 555-0100 4111111111111111 192.0.2.1"
    assert mask_spans(text, find_spans(text)) == "<PHONE> <CARD> <IP>"


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. One or two of us arrive at five on the dot today.",
        "It is available at mail.example, version 1.2.3, someone said.",
        "LOOK AT THIS.NOW count one two three four five six seven eight nine",
        "Привет, это обычный текст. 300.1.2.3 4111111111111112 +1 555",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "+1 ", "one ", "a at a.", " ", "[", "а"]
)
def test_long_repetitive_texts_take_linear_time(piece):
    start = time.process_time()
    find_spans(piece * 100_000 + "@")
    assert time.process_time() - start < 5


def test_corpus_spans_match_reference_patterns(spark, data_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        spans = sorted(
            find_plain_identifiers(text),
            key=lambda span: (span[1], PII_TYPES.index(span[0])),
        )
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert_rows_equal(
        personal_data_spans(spark, data_dir).drop("spans", "n_disguised"), expected
    )


def test_masking_changes_only_text_and_length_columns(spark):
    filler = "word " * 100_000
    pii_rows = [
        (None, "to jo@mail.example", None, None, None),
        (1, filler + "192.0.2.1", "", "", 0),
    ]
    masked_rows = [(None, "to <EMAIL>", None, None), (1, filler + "<IP>", "", "")]
    docs = documents(spark, make_edge_case_rows() + 2 * pii_rows)
    expected = [
        (*row[:4], None if row[1] is None else len(row[1]))
        for row in make_edge_case_rows() + 2 * masked_rows
    ]
    assert_rows_equal(
        mask_personal_data(docs), collect_sorted_rows(documents(spark, expected))
    )
    span_counts_df = (
        find_personal_data(docs)
        .selectExpr("size(spans) AS spans")
        .groupBy("spans")
        .count()
    )
    assert collect_sorted_rows(span_counts_df) == [
        (0, len(make_edge_case_rows())),
        (1, 4),
    ]
    assert (
        collect_sorted_rows(mask_personal_data(docs.limit(0)))
        == collect_sorted_rows(find_personal_data(docs.limit(0)))
        == []
    )
