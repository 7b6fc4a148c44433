"""Tests for suffix-array deduplication, checked against brute-force window counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fieldsieve.llm import suffixes
from fieldsieve.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from fieldsieve.llm.repeats import RepeatIndex, remove_repeats
from tests.llm.support import (
    get_executed_plan,
    generate_text,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows, fetch_sql_rows


def brute_force_trim(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text: bytes):
        return (
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        )

    counts = Counter(window for _, text in texts for window in hash_windows(text))
    trimmed = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(hash_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        trimmed.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return sort_rows(trimmed)


def brute_force_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, list(re.finditer(rb"[^\0- ]+", (text or "").encode())))
        for doc_id, text in rows
    ]

    def iter_ngrams(matches: list[re.Match]):
        words = tuple(match[0] for match in matches)
        return (
            words[start : start + window_size]
            for start in range(len(words) - window_size + 1)
        )

    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in iter_ngrams(words)
    )
    passages = []
    for doc_id, words in tokenized_docs:
        duplicate_mask = bytearray(len(words))
        for start, ngram in enumerate(iter_ngrams(words)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = (match.span() for match in re.finditer(b"x+", duplicate_mask))
        passages.append(
            (doc_id, [(words[a].start(), words[b - 1].end(), b - a) for a, b in spans])
        )
    return sort_rows(passages)


def collect_passages(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.passages))) for row in df.collect()
    )


def collect_trimmed_docs(df) -> list[tuple]:
    rows = df.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def generate_overlapping_docs(seed: int, count: int, max_length: int) -> list[tuple]:
    """Generate documents by joining random substrings of one text, each under `max_length`."""
    rng = random.Random(seed)
    source = generate_text(0, 4 * max_length)

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(max_length)] + generate_text(
            rng.random(), 2
        )

    return [
        (seed * 1000 + n, "".join(sample_fragment() for _ in range(4)))
        for n in range(count)
    ]


def test_removes_exactly_the_bytes_in_duplicate_windows(spark):
    at_threshold, below_threshold = (
        generate_text(n, 200).encode("ascii", "ignore").decode()[:n] for n in (400, 399)
    )
    rows = generate_overlapping_docs(1, 25, 900) + [
        (1, f"<{at_threshold}>{below_threshold}!"),
        (2, f"[{at_threshold}]{below_threshold}?"),
        (3, "a" * 400),
        (4, "b" * 401),
        (5, "héllo " * 150 + generate_text(5, 80)),
        (6, generate_text(6, 100)[:250]),
        (7, generate_text(6, 100)[250:500]),
        (8, generate_text(6, 100)),
        (9, generate_text(9, 30_000) + generate_text(9, 70)),
        *[(10, generate_text(10, 90))] * 2,
        (None, None),
        (None, ""),
    ]
    trimmed_df = remove_repeats(with_conflicting_columns(table(spark, rows)))
    assert collect_trimmed_docs(trimmed_df) == brute_force_trim(rows, 400)


def test_incremental_index_compacts_levels(spark, tmp_path):
    RepeatIndex.create(spark, str(tmp_path), min_length=40)
    rows, level_counts = [], []
    for seed in range(1, 5):
        batch = generate_overlapping_docs(seed, 6, 120) + [
            (seed, generate_text(seed, 3000))
        ]
        rows += batch
        reopened_index = RepeatIndex(spark, str(tmp_path))
        reopened_index.add(table(spark, batch))
        level_counts.append(len(reopened_index.manifest().levels))
    assert level_counts == [1, 1, 2, 1]
    (level,) = reopened_index.manifest().levels
    suffix_arrays = [
        pq.read_table(file)["suffix"].to_pylist()
        for file in tmp_path.glob(f"{level}/part*")
    ]
    assert len(suffix_arrays) == reopened_index.manifest().buckets
    assert all(array == sorted(array) for array in suffix_arrays)
    trimmed_df = reopened_index.deduplicated()
    assert "Bucketed: true" in get_executed_plan(trimmed_df)
    assert collect_trimmed_docs(trimmed_df) == brute_force_trim(rows, 40)
    with pytest.raises(FileExistsError):
        RepeatIndex.create(spark, str(tmp_path))


def test_finds_word_passages_across_batches_without_affecting_trimming(spark, tmp_path):
    words = generate_text(1, 51).split()
    first_batch = generate_overlapping_docs(1, 15, 700) + [
        (1, " ".join(words)),
        (2, " ".join(words[:25])),
        (3, " ".join(words[25:])),
        (4, "a " * 51),
        (5, "b " * 52),
        (6, generate_text(6, 40_000) + " " + generate_text(6, 51)),
        (None, None),
    ]
    second_batch = generate_overlapping_docs(2, 15, 700) + [
        (7, "é " + " \r\n\t".join(words) + "\0é"),
        *[(8, generate_text(8, 55))] * 2,
        (None, " "),
    ]
    RepeatIndex.create(spark, str(tmp_path), min_words=51).add(
        table(spark, first_batch)
    )
    reopened_index = RepeatIndex(spark, str(tmp_path))
    reopened_index.add(table(spark, second_batch))
    trimmed_df = reopened_index.deduplicated()
    assert collect_passages(trimmed_df) == brute_force_passages(
        first_batch + second_batch, 51
    )
    assert collect_trimmed_docs(trimmed_df) == brute_force_trim(
        first_batch + second_batch, 400
    )


def test_query_counts_passages_over_50_words_below_the_byte_threshold(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{n}w{size}" for n in range(size)) for size in (51, 50)
    )
    rows = [
        (1, f"a {at_threshold} b"),
        (2, f"c {at_threshold}"),
        (3, f"d {below_threshold}"),
        (4, f"{below_threshold} e"),
    ]
    table(spark, [*rows, (5, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_rows(repeated_passages(spark, str(tmp_path)).orderBy("doc_id"))
    assert [row["n_removed"] for row in actual] == [0] * 5
    assert [row["n_repeated_words"] for row in actual] == [51, 51, 0, 0, 0]
    assert_same_rows(
        actual, fetch_sql_rows(connect_duckdb(str(tmp_path)), REPEATED_PASSAGES_SQL)
    )


def test_batch_and_row_group_sizes_are_bounded_for_a_large_partition(
    spark, tmp_path, monkeypatch
):
    max_bytes = 5 << 20
    pack_slabs = suffixes.pack_slabs

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        suffixes,
        "pack_slabs",
        lambda batches: pack_slabs(map(check_batch_size, batches)),
    )
    text_expr = "array_join(transform(sequence(1, 1000), n -> sha2(concat(id, ':', n), 256)), ' ')"
    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    original_conf = spark.conf.getAll
    RepeatIndex.create(spark, str(tmp_path)).add(docs_df)
    assert spark.conf.getAll == original_conf

    (metadata,) = map(pq.read_metadata, tmp_path.glob("*/slabs/part*"))
    row_group_sizes = [
        metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)
    ]
    assert max(row_group_sizes) < max_bytes < sum(row_group_sizes) / 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, []), min_length=5, batches=1).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = fetch_sql_rows(connect_duckdb(data_dir), REPEATED_PASSAGES_SQL)
    assert {min(row["n_spans"], 2) for row in expected} == {0, 1, 2}
    assert_same_rows(collect_rows(repeated_passages(spark, data_dir)), expected)
