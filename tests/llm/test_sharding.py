"""Tests for the external shuffle, checked against an in-memory Fisher-Yates shuffle."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.queries import shuffled_shards
from fieldsieve.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_partner,
    write_shards,
)
from tests.llm.support import (
    get_executed_plan,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_fisher_yates_positions_match_sequential_swaps(spark):
    buckets_df = table(
        spark, list(enumerate([1, 2, 3, 17, 64, 3000])), "bucket long, size long"
    )
    bucket, size = F.col("bucket"), F.col("size")
    swap_indices = F.transform(
        F.sequence(F.lit(0), size - 1), lambda step: swap_partner(7, bucket, step)
    )
    for swaps, positions in buckets_df.select(
        swap_indices, fisher_yates(7, bucket, size)
    ).collect():
        items = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(len(swaps)))


def test_every_permutation_is_equally_likely(spark):
    by_permutation = spark.range(12_000).groupBy(
        fisher_yates(1, F.col("id"), F.lit(4)).alias("places")
    )
    counts = [row["count"] for row in by_permutation.count().collect()]
    assert counts == pytest.approx([500] * 24, abs=90)


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, [(n, "x" * (n % 50)) for n in range(1003)])
    sharded_df = shuffle_into_shards(docs_df, 8, bucket_bytes=10_000)
    rows = sharded_df.collect()
    assert "Python" not in get_executed_plan(sharded_df)
    assert_balanced_and_contiguous(rows, 8)
    assert min(Counter(row.shard for row in rows if row.doc_id < 200).values()) >= 10
    repartitioned_df = shuffle_into_shards(
        docs_df.repartition(7), 8, bucket_bytes=10_000
    )
    assert collect_sorted_tuples(repartitioned_df) == sort_rows(map(tuple, rows))
    assert (
        len(set(shuffle_into_shards(docs_df, 8, 1, 10_000).collect()) & set(rows)) < 10
    )


def test_edge_case_rows_round_trip_in_slot_order(spark, tmp_path):
    rows = [
        (None, None),
        (1, ""),
        (2, "é" * 1_000_000),
        *[(3, "twice")] * 2,
        *[(4, "flood")] * 200,
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    sharded_df = shuffle_into_shards(docs_df.withColumn("shard", F.lit("mine")), 3)
    written_df = write_shards(sharded_df, str(tmp_path / "out"))
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert collect_sorted_tuples(
        written_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df)
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(table(spark, [(1, "a"), (2, "b")]), 8).collect(), 8
    )
    assert (
        write_shards(
            shuffle_into_shards(table(spark, []), 8), f"{tmp_path}/out"
        ).count()
        == 0
    )


def test_query_reports_length_and_checksum_of_written_texts(spark, data_dir):
    rows = shuffled_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
