"""Tests for tokenization, staged tables, connected components and running totals."""

from __future__ import annotations

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.batches import chunk_by_bytes
from fieldsieve.llm.components import connected_components
from fieldsieve.llm.scatter import compute_bucket_offsets, assign_random_keys
from fieldsieve.llm.tables import find_duplicate_keys, stage_rows, store
from fieldsieve.llm.words import tokenize
from tests.llm.support import get_executed_plan, table, collect_sorted_tuples, sort_rows


def test_token_hashes_match_iff_tokens_are_equal():
    long_prefix = "x" * 40
    texts = [
        "Año, año!! a",
        "",
        "ñu—数据ok",
        f"{long_prefix}a {long_prefix}b abcdefghi abcdefghj",
        "a Año",
    ]
    expected_tokens = [
        ["Año", ",", "año", "!!", "a"],
        [],
        ["ñu", "—", "数", "据", "ok"],
        [f"{long_prefix}a", f"{long_prefix}b", "abcdefghi", "abcdefghj"],
        ["a", "Año"],
    ]
    tokens = tokenize(pa.array(["skipped", *texts])[1:], keep_marks=True)
    assert tokens.counts.tolist() == [
        len(text_tokens) for text_tokens in expected_tokens
    ]
    pairs = set(zip(sum(expected_tokens, []), tokens.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes.tolist()))
    assert tokenize(pa.array(texts), keep_marks=False).counts.tolist() == [
        3,
        0,
        4,
        4,
        2,
    ]


def test_chunks_cover_all_texts_and_isolate_oversized_ones():
    texts = pa.array(["ab", "cd", "x" * 9, "", "e"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_by_bytes(texts, 4)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_attach_annotates_staged_records_without_shuffling_them(spark):
    staged = stage_rows(table(spark, [(1, "a"), (1, "a"), (None, None)]), "test")
    row_id = (
        staged.table.filter("record.doc_id = 1")
        .agg(F.min("row").alias("row"))
        .first()
        .row
    )
    annotated = staged.attach(
        table(spark, [(row_id, "x"), (row_id, "y")], "row long, say string")
    )
    result = annotated.select("record.*", F.sort_array("notes.say"))
    assert get_executed_plan(result).count("Exchange") == 1
    assert collect_sorted_tuples(result) == sort_rows(
        [(1, "a", ["x", "y"]), (1, "a", []), (None, None, [])]
    )
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("fieldsieve")
    ]


@pytest.fixture
def everything_is_large(spark):
    """Disable auto-broadcast and lower AQE thresholds so small joins are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_joining_duplicate_key_counts_uses_skew_join_for_hot_key(
    spark, everything_is_large
):
    ids = spark.range(20_000, numPartitions=4)
    skewed_df = store(ids.selectExpr("id", "IF(id % 100 = 0, id, -1) AS key"), "test")
    baseline = skewed_df.join(
        skewed_df.groupBy("key").count().filter("count > 1"), "key"
    )
    result = skewed_df.join(find_duplicate_keys(skewed_df, "key"), "key")
    assert collect_sorted_tuples(result) == collect_sorted_tuples(baseline)
    assert "skew=true" in get_executed_plan(result)
    assert "skew=true" not in get_executed_plan(baseline)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(700, 760)),
        (5000, 5000),
    ]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert roots == dict.fromkeys(range(-49, 50), -50) | dict.fromkeys(
        [*range(701, 760), 900], 700
    )


def test_connected_components_merge_across_arrow_batches(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    components = {node: {node} for node in range(400)}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, "256")
    try:
        roots = dict(
            connected_components(table(spark, edges, "a long, b long")).collect()
        )
    finally:
        spark.conf.unset(conf_key)
    assert roots == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_bucket_offsets_accumulate_across_bucket_ranges(spark):
    buckets = list(range(0, 20_000, 1_500))
    sizes_df = table(
        spark,
        [(bucket, bucket % 7) for bucket in buckets] * 2,
        "bucket long, size long",
    )
    totals = [2 * (bucket % 7) for bucket in buckets]
    expected = zip(buckets, totals, accumulate(totals, initial=0))
    assert collect_sorted_tuples(
        compute_bucket_offsets(sizes_df, F.col("size"))
    ) == sort_rows(expected)


def test_duplicate_rows_get_distinct_random_keys(spark):
    rows = [(1, "same")] * 500 + [(None, "a"), (2, None)]
    keyed = assign_random_keys(table(spark, rows), seed=1)
    assert collect_sorted_tuples(keyed.records.select("record.*")) == sort_rows(rows)
    assert collect_sorted_tuples(keyed.records.select("draw")) == collect_sorted_tuples(
        keyed.census
    )
    assert keyed.census.distinct().count() == len(rows)
