"""Tests for value profiling, sampling, estimation and catalog extraction, using synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldsieve.functions.profiles import format_average_length, profile_tokens
from fieldsieve.operators import sampling
from fieldsieve.operators.features import with_sample_profile
from fieldsieve.operators.profiling import (
    count_values,
    estimate_uniqueness,
    profile_values,
)
from fieldsieve.operators.warehouse import extract_field_catalog
from fieldsieve.queries import scanning
from fieldsieve.queries.dataset import Dataset
from tests.support import collect_by_key, make_column_values, collect_rows


@pytest.fixture(scope="module")
def given_values(spark, data_dir) -> dict[int, Counter]:
    value_counts = defaultdict(Counter)
    for row in collect_rows(Dataset(spark, data_dir).table("column_values")):
        value_counts[row["field_id"]].update(filter(None, [row["cell_text"]]))
    return value_counts


def test_array_and_row_inputs_produce_same_profile(spark):
    values = {
        1: ["12\n", "１２", "a@example.com", "👍字", "12\n"],
        2: ["7"] * 3,
        3: [],
        4: [" "],
    }
    samples_df = spark.createDataFrame(
        list(values.items()), "field_id long, samples array<string>"
    )
    values_df = make_column_values(
        spark, {key: [*texts, None, ""] for key, texts in values.items()}
    )
    row_profiles = collect_by_key(profile_values(count_values(values_df)))
    assert row_profiles == collect_by_key(
        with_sample_profile(samples_df).drop("samples")
    )
    profile = row_profiles[1]["profile"]
    assert (profile["numeric_ratio"], profile["unique_ratio"]) == (0.2, 0.8)
    assert profile["min_length"] == 2
    assert profile["pattern_names"] == ["email", "amount"]
    assert profile["pattern_ratios"] == [0.2, 0.6]


def test_pattern_with_ratio_rounded_to_zero_is_listed_without_token(spark):
    values_df = make_column_values(spark, {1: ["x"] * 30_000 + ["a@example.com"]})
    profiles_df = profile_values(count_values(values_df))
    profile = F.col("profile")
    pattern_names, tokens, avg_length = profiles_df.select(
        profile.pattern_names, profile_tokens(profile), format_average_length(profile)
    ).first()
    assert (pattern_names, tokens, avg_length) == (
        ["email"],
        ["sample_count_30001", "len_short"],
        "1.0",
    )


def test_samples_each_field_without_replacement(spark, data_dir, given_values):
    samples = collect_by_key(scanning.sample_column_values(spark, data_dir))
    assert samples.keys() == given_values.keys()
    for field_id, row in samples.items():
        assert row["value_count"] == given_values[field_id].total()
        assert (
            len(row["sample_values"])
            == row["sample_count"]
            == min(3, row["value_count"])
        )
        assert Counter(row["sample_values"]) <= given_values[field_id]
    repartitioned_df = (
        Dataset(spark, data_dir).table("column_values").repartition(5, "scanned_at")
    )
    assert collect_by_key(sampling.sample_values(repartitioned_df)) == samples
    assert collect_by_key(sampling.sample_values(repartitioned_df, seed=1)) != samples


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    values_df = make_column_values(
        spark, {field_id: list("aaaaaabbcd") for field_id in range(4000)}
    )
    samples = [
        row["sample_values"] for row in collect_rows(sampling.sample_values(values_df))
    ]
    frequencies = {value: n / 12_000 for value, n in Counter(sum(samples, [])).items()}
    assert frequencies == pytest.approx(
        {"a": 0.6, "b": 0.2, "c": 0.1, "d": 0.1}, abs=0.015
    )
    assert samples.count(list("aaa")) / 4000 == pytest.approx(1 / 6, abs=0.02)


def test_large_sample_preserves_duplicate_ratio(spark):
    values_df = make_column_values(
        spark, {1: ["same"] * 20_000 + [f"n{n}" for n in range(40_000)], 2: ["few"]}
    )
    samples = collect_by_key(sampling.sample_values(values_df, size=3000))
    counts = Counter(samples[1]["sample_values"])
    assert (counts.total(), samples[2]["sample_values"]) == (3000, ["few"])
    assert counts.pop("same") == pytest.approx(1000, abs=90)
    assert set(counts.values()) == {1}


def test_distinct_estimates_are_within_tolerance(spark, data_dir, given_values):
    estimates = collect_by_key(scanning.approx_column_uniqueness(spark, data_dir))
    assert estimates.keys() == {key for key, values in given_values.items() if values}
    for field_id, row in estimates.items():
        assert (
            1
            <= row["distinct_estimate"]
            <= row["value_count"]
            == given_values[field_id].total()
        )
        assert row["distinct_estimate"] == pytest.approx(
            len(given_values[field_id]), rel=0.05
        )


def test_high_cardinality_estimate_is_independent_of_row_order(spark):
    values_df = spark.range(600_000).selectExpr(
        "id % 2 field_id", "string(id % 400000) cell_text"
    )
    first, second = (
        collect_by_key(estimate_uniqueness(values_df.repartition(n))) for n in (1, 7)
    )
    assert first == second
    assert first[0]["distinct_estimate"] == pytest.approx(200_000, rel=0.05)


def test_pattern_ratio_estimates_are_exact_for_small_fields(
    spark, data_dir, given_values
):
    scan_rows = collect_rows(scanning.scan_value_patterns(spark, data_dir))
    exact_ratios = {
        (row["field_id"], row["pattern_name"]): row["hit_ratio"] for row in scan_rows
    }
    estimates = collect_rows(scanning.approx_pattern_ratios(spark, data_dir))
    assert len(estimates) == 13 * sum(map(bool, given_values.values()))
    for row in estimates:
        ratio = exact_ratios.get((row["field_id"], row["pattern_name"]), 0)
        assert row["value_count"] == given_values[row["field_id"]].total()
        tolerance = 0.05 if ratio and row["value_count"] > 1000 else 0
        assert abs(row["ratio_estimate"] - ratio) <= tolerance


def test_heavily_duplicated_value_does_not_bias_ratio_estimate(spark):
    values_df = make_column_values(
        spark, {1: ["a@example.com"] * 20_000 + [f"n{n}" for n in range(40_000)]}
    )
    estimates = collect_by_key(
        sampling.estimate_pattern_ratios(values_df), "pattern_name"
    )
    assert estimates["email"]["ratio_estimate"] == pytest.approx(1 / 3, abs=0.03)
    repartitioned_estimates_df = sampling.estimate_pattern_ratios(
        values_df.repartition(3)
    )
    assert estimates == collect_by_key(repartitioned_estimates_df, "pattern_name")


def test_catalog_extraction_handles_edge_case_columns_and_empty_tables(spark):
    schema = "zero double, nan double, `a.b` string, nothing int, tags map<string,int>, raw binary"
    nan = float("nan")
    edge_cases_df = spark.createDataFrame(
        [(0.0, nan, "", None, {"k": 1}, b"\xff"), (-0.0, nan, "x", None, {}, b"\xfe")],
        schema,
    )
    catalog_df = extract_field_catalog({"odd": edge_cases_df, "empty": spark.range(0)})
    column_stats = {
        r.column_name: (r.row_count, r.is_unique, r.sample_count)
        for r in catalog_df.collect()
    }
    assert column_stats == {
        "zero": (2, False, 1),
        "nan": (2, False, 1),
        "a.b": (2, True, 1),
        "nothing": (2, False, 0),
        "tags": (2, True, 2),
        "raw": (2, True, 2),
        "id": (0, False, 0),
    }
