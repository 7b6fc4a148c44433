"""Tests for Lempel-Ziv fingerprints, checked against exact Jaccard similarity of phrase sets."""

from __future__ import annotations

import pytest

from fieldsieve.llm.phrases import (
    lz78_phrases,
    fingerprint_documents,
    estimate_jaccard,
    phrase_fingerprints,
)
from tests.llm.support import generate_text, table, with_conflicting_columns


def jaccard(left: str, right: str) -> float:
    left_phrases = lz78_phrases(left.encode())
    right_phrases = lz78_phrases(right.encode())
    return len(left_phrases & right_phrases) / len(left_phrases | right_phrases)


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    fingerprints = phrase_fingerprints("a", "b")
    similarity = estimate_jaccard(fingerprints[0], fingerprints[1])
    return [
        row[0]
        for row in table(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]


def test_lz78_emits_shortest_unseen_phrases():
    expected = {
        int.from_bytes(b"\1" + phrase) for phrase in (b"a", b"b", b"ab", b"aba")
    }
    assert lz78_phrases(b"abababaab") == expected


def test_similarity_is_exact_for_small_dictionaries(spark):
    pairs = [
        ("abababaab", "abcabc"),
        (generate_text(1, 15), generate_text(2, 15)),
        ("abc", "xyz"),
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )
    assert estimate_similarities(spark, [(None, ""), ("a", None)]) == [1.0, 0.0]


def test_similarity_approximates_jaccard_for_large_dictionaries(spark):
    text = generate_text(1, 2000)
    pairs = [
        (
            text,
            text[: len(text) * shared_quarters // 4]
            + generate_text(2, 2000 - 500 * shared_quarters),
        )
        for shared_quarters in range(5)
    ]
    estimated = estimate_similarities(spark, pairs)
    assert estimated == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)
    assert estimated[0] < estimated[2] < estimated[4] == 1.0


def test_handles_edge_case_rows(spark):
    long_text = "ab" * 300_000
    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, long_text),
        (4, long_text + generate_text(1, 500)),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    result = fingerprint_documents(docs)
    fingerprints = [row.fingerprint for row in result.collect()]
    assert result.columns == docs.columns
    assert fingerprints[:2] == ["", ""]
    assert fingerprints[2] == fingerprints[3] and fingerprints[4] != fingerprints[5]
    assert fingerprint_documents(docs.limit(0)).count() == 0
