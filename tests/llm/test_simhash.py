"""Tests for SimHash fingerprints and near-duplicate pairs, checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from fieldsieve.llm.queries import simhash_groups
from fieldsieve.llm.simhash import (
    drop_near_duplicates,
    find_similar_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    generate_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)


def reference_simhash(shingles: list[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \t\n", []),
        ("One\x0bTWO", ["one two"]),
        ("É b\xa0c d e", ["É b\xa0c d", "b\xa0c d e"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, shingles):
    assert simhash(text.encode()) % 2**64 == reference_simhash(shingles)


def test_simhash_does_not_truncate_long_text():
    assert simhash(b"a " * 70_000 + b"b " * 70_010) % 2**64 == reference_simhash(
        ["b b b"]
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"), [(1, 256), (2, 256), (2, 12), (5, 60)]
)
def test_finds_all_similar_pairs_in_dense_clusters(spark, max_distance, crowd_size):
    rng = random.Random(crowd_size)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    )
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = (
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert collect_sorted_tuples(
        find_similar_fingerprints(fingerprints_df, max_distance, crowd_size)
    ) == sort_rows(expected)


@pytest.mark.parametrize("look_alikes", [0, 1500])
def test_finds_pairs_at_distance_two_with_or_without_key_skew(spark, look_alikes):
    rng = random.Random(look_alikes)
    fingerprints = set()
    for first_bit, second_bit in combinations(range(0, 64, 3), 2):
        value = rng.getrandbits(64)
        fingerprints |= {value, value ^ 1 << first_bit ^ 1 << second_bit}
    fingerprints |= {rng.getrandbits(20) for _ in range(look_alikes)}
    fingerprints = sorted(value - 2**63 for value in fingerprints)
    pairs_df = find_similar_fingerprints(
        table(spark, [(value,) for value in fingerprints], "fingerprint long")
    )
    expected = (
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    )
    assert collect_sorted_tuples(pairs_df) == sort_rows(expected)


def test_query_uses_min_doc_id_as_group_id(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    fingerprints = {
        doc.doc_id: simhash((doc.text or "").encode()) % 2**64 for doc in docs
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)
    expected = (
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_tuples(simhash_groups(spark, data_dir)) == sort_rows(expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 5000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper().replace("É", "é").replace("Ñ", "ñ")),
    ]
    rows += [
        (5, None),
        (4, ""),
        (8, "twice over"),
        (8, "twice over"),
        (None, "on its own"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    groups_df = near_duplicate_groups(docs_df).drop("fingerprint")
    expected_groups = [
        (7, 3),
        (3, 3),
        (None, 3),
        (5, 4),
        (4, 4),
        (8, 8),
        (8, 8),
        (None, None),
    ]
    assert collect_sorted_tuples(groups_df) == sort_rows(expected_groups)
    input_rows = docs_df.collect()
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(
        input_rows[n] for n in (1, 4, 5, 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
