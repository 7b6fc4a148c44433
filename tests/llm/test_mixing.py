"""Tests for Pfair mixing: the lag bound on every schedule prefix, and document placement."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.mixing import (
    Mixture,
    TemperatureMixture,
    earliest_deadline_first,
    mix_sources,
)
from fieldsieve.llm.queries import source_schedule
from fieldsieve.llm.slots import period_slots
from tests.llm.support import table, sort_rows, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
TOKEN_COUNTS_SCHEMA = "doc_id long, tokens long, source string"


def largest_lag(schedule: list, weights: dict) -> Fraction:
    allocated, lags = Counter(), []
    for num_slots, source in enumerate(schedule, 1):
        allocated[source] += 1
        lags += [
            abs(allocated[s] - Fraction(num_slots * w, sum(weights.values())))
            for s, w in weights.items()
        ]
    return max(lags)


@pytest.mark.parametrize("seed", range(20))
def test_earliest_deadline_first_keeps_lag_below_one_block(seed):
    rng = random.Random(seed)
    weights = [1, *(rng.choice([0, 1, 2, 7, 30, 61]) for _ in range(rng.randrange(8)))]
    lane_by_slot = {
        slot: lane
        for lane, lane_slots in enumerate(earliest_deadline_first(weights))
        for slot in lane_slots
    }
    assert (
        largest_lag(
            [lane_by_slot[slot] for slot in range(sum(weights))],
            dict(enumerate(weights)),
        )
        < 1
    )


def test_interleaves_documents_until_a_source_is_exhausted(spark):
    sources = ["web"] * 300 + ["books"] * 30 + ["code"] * 50 + ["unwanted"] * 5
    docs = table(
        spark, [(n, "", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    weights = {"web": 5, "books": 3, "code": 2}

    def mix(df):
        return mix_sources(df, Mixture(weights | {"absent": 9}), F.lit(1), block_size=1)

    rows = mix(docs).schedule.collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.slot
    )
    assert [row.slot for row in selected_rows] == list(range(101))
    assert Counter(row.source for row in selected_rows) == {
        "web": 51,
        "books": 30,
        "code": 20,
    }
    assert largest_lag([row.source for row in selected_rows], weights) < 1
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert mix(docs.repartition(5)).interleaved.collect() == [
        row[:3] for row in selected_rows
    ]


def test_source_offsets_are_contiguous_across_buckets(spark):
    rows = [(n, 100_000 + n, "hot" if n % 3 else "cold") for n in range(300)]
    docs = table(spark, rows, "doc_id long, tokens long, source string")
    streams = defaultdict(list)
    for row in mix_sources(
        docs, size=F.col("tokens"), block_size=1000
    ).schedule.collect():
        streams[row.source].append((row.block * 1000 + row.block_offset, row.tokens))
    for stream in map(sorted, streams.values()):
        assert [start for start, _ in stream] == [0, *map(sum, stream[:-1])]


def test_temperature_downsamples_largest_source_and_tiny_sources_do_not_truncate_mix(
    spark,
):
    sources = ["big"] * 900 + ["small"] * 100 + ["tiny", None]
    docs = table(
        spark, [(n, "", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    selected_docs = mix_sources(
        docs, TemperatureMixture(temperature=2, keep_share=0.3), block_size=1
    ).kept
    counts = dict(selected_docs.groupBy("source").count().collect())
    assert counts["big"] / counts["small"] == pytest.approx(3, rel=0.05)
    assert sum(counts.values()) == pytest.approx(300, rel=0.05)


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ({"only": 50}, {"only": 50}),
        ({"a": 50, "b": 50, "c": 50}, {"a": 50, "b": 50, "c": 50}),
        ({"big": 400, "small": 100, None: 1}, {"big": 200, "small": 100, None: 1}),
    ],
)
def test_without_budget_drops_only_what_weights_require(spark, sizes, expected):
    rows = [(n, "", source) for n, source in enumerate(Counter(sizes).elements())]
    selected_docs = mix_sources(table(spark, rows, DOCS_SCHEMA), block_size=1).kept
    assert Counter(row.source for row in selected_docs.collect()) == expected


def test_rare_sources_keep_their_full_quota(spark):
    doc_specs = (
        [(100_000, "big")] * 1000 + [(1000, "rare")] * 15 + [(500, None), (500, "")] * 2
    )
    docs = table(
        spark, [(n, *spec) for n, spec in enumerate(doc_specs)], TOKEN_COUNTS_SCHEMA
    )
    selected_docs = mix_sources(
        docs, TemperatureMixture(keep_share=0.8), F.col("tokens"), block_size=1000
    ).kept
    counts = dict(selected_docs.groupBy("source").count().collect())
    assert counts == {"big": 800, "rare": 15, None: 2, "": 2}


def test_long_tail_sources_meet_quotas_alongside_hot_source(spark):
    sources = ["hot"] * 6000 + [f"tail{n}" for n in range(12_000)]
    docs = table(
        spark, [(n, "", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    mix = mix_sources(docs, TemperatureMixture(keep_share=0.8), block_size=1)
    selected_rows = mix.schedule.filter("selected").collect()
    counts = Counter(row.source for row in selected_rows)
    assert counts.pop("hot") == pytest.approx(2400, abs=1)
    assert len(counts) == 12_000
    assert sorted(row.slot for row in selected_rows) == list(range(len(selected_rows)))
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)


@pytest.mark.parametrize("seed", range(4))
def test_parallel_span_scheduling_matches_sequential_schedule(spark, seed):
    weights = sorted(random.Random(seed).choices([0, 1, 1, 2, 3, 7, 30, 61, 400], k=25))
    lanes = table(spark, list(enumerate(weights)), "lane long, weight long")
    sequential_schedule = enumerate(earliest_deadline_first(weights))
    expected = [
        (lane, *assignment)
        for lane, lane_slots in sequential_schedule
        for assignment in enumerate(lane_slots)
    ]
    assert sorted(map(tuple, period_slots(lanes, span_slots=10).collect())) == expected


def test_edge_case_rows_get_distinct_positions(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "é" * 500_000, "a"),
        *[(3, "twice", "b")] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA)).withColumn(
        "Slot", F.lit("mine")
    )
    mix = mix_sources(docs, Mixture({"a": 1}, others=1), block_size=2_000_000)
    assert sort_rows(mix.kept.collect()) == sort_rows(docs.collect())
    positions = mix.schedule.select("source", "slot", "block_offset").collect()
    assert {(row.source, row.slot) for row in positions} == {
        (None, 0),
        ("b", 0),
        ("a", 1),
    }
    assert len({(row.slot, row.block_offset) for row in positions}) == len(rows)
    assert mix_sources(docs.limit(0)).schedule.count() == 0


def test_mixture_rejects_invalid_weights():
    for weights in ({}, {"a": 0}, {"a": 2, "b": -1}):
        with pytest.raises(ValueError, match="Weights"):
            Mixture(weights)


def test_source_schedule_query_meets_target_weights(spark, data_dir):
    rows = source_schedule(spark, data_dir).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    for row in rows:
        if row.selected:
            assert abs(row.block + 1 - (row.slot + 1) * row.target_weight) < 1
    selected_fraction = sum(row.size for row in rows if row.selected) / sum(
        row.size for row in rows
    )
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    sorted_sizes = sorted(sizes.values())
    limiting_size = next(
        s
        for s, cumulative in zip(sorted_sizes, accumulate(sorted_sizes))
        if cumulative > sizes.total() / 100
    )
    min_fraction = (
        sum(min(size, (size * limiting_size) ** 0.5) for size in sorted_sizes)
        / sizes.total()
    )
    assert min_fraction <= selected_fraction <= min_fraction + 0.06


def test_budget_retains_requested_fraction_of_bytes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    total_bytes = F.sum(F.octet_length("text"))
    selected_docs = mix_sources(docs, TemperatureMixture(keep_share=0.8)).kept
    selected_fraction = (
        selected_docs.agg(total_bytes).first()[0] / docs.agg(total_bytes).first()[0]
    )
    assert selected_fraction == pytest.approx(0.8, abs=0.06)
