"""Tests for repeated span removal against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from wakeline.llm import repeated_spans
from wakeline.llm.queries import read_documents, repeated_span_removal
from wakeline.llm.repeated_spans import remove_repeated_spans


def reference_span_removal(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, removal_mask) if not removed
        )


def assert_matches_reference(spark, rows, width, clashing=False):
    result = remove_repeated_spans(
        create_documents_df(spark, rows, clashing), width
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(reference_span_removal(rows, width))


def test_removes_span_at_threshold_and_keeps_shorter_span(spark):
    long = generate_text(1, 60)[:200]
    short = generate_text(2, 60)[:199]
    rows = [
        (1, f"A{long}B{short}C"),
        (2, f"D{long}E{short}F"),
        (3, short[:100]),
        (4, short[100:]),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_spans(create_documents_df(spark, rows)).collect()
    }
    assert [tuple(span) for span in result[1].removed] == [(1, 201)]
    assert bytes(result[2].kept).decode() == f"DE{short}F"
    assert result[3].removed == result[4].removed == []


@pytest.mark.parametrize("width", [8, 13, 21])
def test_matches_reference_on_random_two_letter_texts(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(80)]
    assert_matches_reference(spark, rows, width)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_matches_reference(spark, edge_case_rows(), 200, clashing=True)


def test_splitting_skewed_buckets_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_CROWDED_FLOOR", 2)
    passage = generate_text(1, 70)
    line = generate_text(2, 25)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {passage} {generate_text(n % 90 + 500, 40)} {line}",
        )
        for n in range(150)
    ]
    assert_matches_reference(
        spark, rows + [(n, generate_text(3, 90)) for n in range(200, 280)], 200
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).count() == 0


def test_rejects_threshold_below_minimum(spark):
    with pytest.raises(ValueError):
        remove_repeated_spans(create_documents_df(spark, []), 7)


def test_query_summary_matches_reference(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_span_removal(rows, 200)
    }
    assert (
        set(map(tuple, repeated_span_removal(spark, small_dir).collect())) == expected
    )
