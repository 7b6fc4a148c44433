"""Tests for the line-level edit-distance join, checked against all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.edit_distance import banded_edit_distance
from fieldsieve.llm.lines import hot_bucket_candidates, deduplicate_lines
from tests.llm.support import (
    get_executed_plan,
    generate_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)


def bounded_edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance capped at `limit`, trying each edit at the first mismatch."""
    mismatch = next(
        (n for n, pair in enumerate(zip(left, right)) if len(set(pair)) > 1), None
    )
    if mismatch is None or limit == 0:
        return min(abs(len(left) - len(right)), limit)
    offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        bounded_edit_distance(left[mismatch + a :], right[mismatch + b :], limit - 1)
        for a, b in offsets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *"ab é😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_edit_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab 😀\r", k=rng.choice([0, 1, 3, 31, 33, 100])))
        for _ in range(3000)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(max_edits + 4)))
        for text in texts
    ]
    distances = table(spark, pairs, "a string, b string").select(
        banded_edit_distance(F.col("a"), F.col("b"), max_edits),
        F.least(F.levenshtein("a", "b"), F.lit(max_edits + 1)),
    )
    assert set(map(tuple, distances.collect())) == {
        (n, n) for n in range(max_edits + 2)
    }


@pytest.mark.parametrize(
    ("max_edits", "crowd_size"), [(2, 1000), (2, 4), (3, 12), (1, 0)]
)
def test_finds_all_near_duplicate_pairs_and_removes_later_lines(
    spark, max_edits, crowd_size
):
    rng = random.Random(crowd_size)
    base_lines = [
        generate_text(n, 40)[:n] for n in (1, 3, 6, 11, 24, 47, 48, 49, 64, 72, 73, 150)
    ]
    doc_lines = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
            for _ in range(8)
        ]
        for _ in range(30)
    ]
    docs = table(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)]
    )
    result = deduplicate_lines(docs, max_edits, crowd_size)

    first_positions: dict[str, tuple] = {}
    for doc_id, lines in enumerate(doc_lines):
        for line_no, line in enumerate(lines):
            if line.strip():
                first_positions.setdefault(line, (doc_id, line_no))
    distances = (
        (a, b, bounded_edit_distance(a, b, max_edits + 1))
        for a, b in combinations(first_positions, 2)
    )
    expected_links = [(a, b, edits) for a, b, edits in distances if edits <= max_edits]
    assert collect_sorted_tuples(result.links) == sort_rows(
        (*first_positions[a], *first_positions[b], edits)
        for a, b, edits in expected_links
    )

    retained_positions = set(first_positions.values()) - {
        first_positions[later] for _, later, _ in expected_links
    }
    for row in result.documents.collect():
        numbered_lines = enumerate(doc_lines[row.doc_id])
        expected_lines = [
            line
            for n, line in numbered_lines
            if not line.strip() or (row.doc_id, n) in retained_positions
        ]
        assert (row.text, row.n_lines, row.n_removed) == (
            "\n".join(expected_lines),
            8,
            8 - len(expected_lines),
        )
        for match in row.matches:
            line = doc_lines[row.doc_id][match.line_no]
            assert (match.class_doc_id, match.class_line_no) == first_positions[line]
            assert match.n_links == sum(line in link[:2] for link in expected_links)


def test_hot_bucket_candidates_avoid_all_pairs_for_templated_lines(spark):
    rng = random.Random(1)
    order_numbers = {"".join(rng.sample("0123456789", 10)) for _ in range(500)}
    anagrams = [f"Order {number} has shipped" for number in sorted(order_numbers)]
    lines = anagrams + sorted(
        {apply_random_edits(rng, line, 2) for line in anagrams[:100]} - set(anagrams)
    )
    lines_df = table(spark, list(enumerate(lines)), "line long, text string")
    candidates = set(
        collect_sorted_tuples(hot_bucket_candidates(lines_df, max_edits=2))
    )

    all_pairs = combinations(range(len(lines)), 2)
    expected_links = {
        (a, b)
        for a, b in all_pairs
        if bounded_edit_distance(lines[a], lines[b], 3) <= 2
    }
    assert len(expected_links) > 80 and expected_links <= candidates
    assert sum(right < len(anagrams) for _, right in candidates) < len(anagrams)


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(1, 20_000)
    rows = [
        (None, "shared with the first document"),
        (1, f"{long_line}\n\n \nshared with the first document"),
        (2, f"x{long_line}y\n\nstays here"),
        *[(3, "a row that is there twice")] * 2,
        (4, None),
        (5, ""),
    ]
    documents = deduplicate_lines(
        with_conflicting_columns(table(spark, rows))
    ).documents
    assert "Python" not in get_executed_plan(documents)
    assert collect_sorted_tuples(documents.drop("matches")) == sort_rows(
        [
            (None, "", 1, 1, 0),
            (1, rows[1][1], 4, 0, 1),
            (2, "\nstays here", 3, 1, 1),
            (3, "a row that is there twice", 1, 0, 0),
            (3, "", 1, 1, 0),
            (4, None, 0, 0, 0),
            (5, "", 0, 0, 0),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).documents.count() == 0
