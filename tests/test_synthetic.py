"""Tests for synthetic field generation and model training on synthetic data."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from fieldsieve.functions.patterns import PATTERNS
from fieldsieve.functions.text import HAN
from fieldsieve.operators.features import extract_features
from fieldsieve.operators.synthetic import (
    POOL_COLUMNS,
    generate_synthetic_value,
    generate_fields,
)
from fieldsieve.operators.tfidf import count_terms
from fieldsieve.plans import learning_curves
from fieldsieve.plans.learning_curves import StoppingRule, SyntheticSchedule
from fieldsieve.queries import bootstrapping
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import clean_records, read_examples
from fieldsieve.sources.versions import current_version
from tests.support import assert_same_rows, collect_by_key, collect_rows


@pytest.fixture
def templates(spark, data_dir):
    return Dataset(spark, data_dir).table("field_templates")


def test_generated_values_match_family_pattern(spark):
    regexes = {pattern.name: pattern.regex for pattern in PATTERNS}
    regexes |= {"han_text": f"^[{HAN}]+$", "digits": "^[0-9]+$", "other": "^[a-z]+$"}
    families_df = spark.range(300).withColumn("family", F.explode(F.lit(list(regexes))))
    values_df = families_df.select(
        "family", generate_synthetic_value(F.col("family"), F.xxhash64("id"))
    )
    assert [
        row for row in values_df.collect() if not re.search(regexes[row[0]], row[1])
    ] == []


def test_records_are_sampled_from_their_template(spark, data_dir, templates):
    templates_by_label = collect_by_key(templates, "broad_label")
    records = collect_rows(bootstrapping.generate_synthetic_fields(spark, data_dir))
    record_keys = sorted((record["label"], record["record_no"]) for record in records)
    assert record_keys == [
        (label, n) for label in sorted(templates_by_label) for n in range(1, 41)
    ]
    for record in records:
        template = templates_by_label[record["label"]]
        assert all(
            record[name] in template[pool] for name, pool in POOL_COLUMNS.items()
        )
        assert all(
            template[flag] in (None, record[flag]) for flag in ("nullable", "is_unique")
        )
        assert len(record["sample_values"]) == 3 and all(record["sample_values"])
    assert_same_rows(
        collect_rows(generate_fields(templates.repartition(5)).drop("seed")), records
    )
    assert collect_rows(generate_fields(templates, seeds=[1]).drop("seed")) != records


def test_sampling_is_uniform_independent_and_handles_empty_pools(templates):
    empty_array = F.array().cast("array<string>")
    overrides = {
        "table_names": F.lit(["a", "b"]),
        "column_names": F.lit(["a", None]),
        "data_types": empty_array,
        "value_families": empty_array,
        "nullable": F.lit(None),
        "is_unique": F.lit(None),
    }
    records_df = generate_fields(templates.limit(1).withColumns(overrides), 25_001)
    predicates = ["nullable", "is_unique", "table_name = column_name", "data_type = ''"]
    stats_df = records_df.selectExpr(
        "count(DISTINCT record_no)", *(f"avg(int({x}))" for x in predicates)
    )
    assert list(stats_df.first()) == pytest.approx(
        [25_001, 1 / 2, 1 / 3, 1 / 4, 1], abs=0.012
    )


def test_invalid_settings_raise_value_error(templates):
    invalid_calls = [
        lambda: generate_fields(templates, records_per_label=0),
        lambda: generate_fields(templates, samples_per_record=0),
        lambda: StoppingRule(target=0),
        lambda: StoppingRule(target=1.01),
        lambda: StoppingRule(max_rounds=0),
        lambda: StoppingRule(max_rounds=2, interval=3),
        lambda: SyntheticSchedule(increment=0),
        lambda: SyntheticSchedule(validation_seeds=[]),
    ]
    for invalid_call in invalid_calls:
        with pytest.raises(ValueError):
            invalid_call()


def test_model_matches_exported_training_records(spark, data_dir, templates, tmp_path):
    learning_curves.train_on_templates(
        spark, templates, str(tmp_path), export_records=True
    )
    exported_df = read_examples(
        spark, f"{current_version(spark, str(tmp_path)).path}/records"
    )
    counts_df = count_terms(extract_features(clean_records(exported_df)), ["label"])
    label_terms = set(counts_df.drop("term_count").collect())
    summary = collect_rows(bootstrapping.train_on_synthetic(spark, data_dir))
    assert len(summary) == templates.count()
    for row in summary:
        assert (row["example_count"], row["log_prior"]) == (
            60,
            math.log(1 / len(summary)),
        )
        assert row["term_count"] == sum(
            label == row["label"] for label, _ in label_terms
        )
        assert row["vocabulary_size"] == len({term for _, term in label_terms})


def test_model_generalizes_to_held_out_synthetic_and_real_fields(spark, data_dir):
    synthetic_metrics = collect_rows(
        bootstrapping.evaluate_synthetic_sets(spark, data_dir)
    )
    overall_accuracy = round(
        sum(row["correct"] for row in synthetic_metrics)
        / (24 * len(synthetic_metrics)),
        4,
    )
    assert {(row["total"], row["overall_accuracy"]) for row in synthetic_metrics} == {
        (24, overall_accuracy)
    }
    assert overall_accuracy >= 0.7
    real_metrics = collect_rows(
        bootstrapping.synthetic_model_on_real_labels(spark, data_dir)
    )
    assert sum(row["correct"] for row in real_metrics) >= 0.5 * sum(
        row["total"] for row in real_metrics
    )
    assert all(
        row["accuracy"] == round(row["correct"] / row["total"], 4)
        for row in real_metrics
    )


def test_training_set_grows_until_target_and_only_best_model_is_tested(
    spark, data_dir, templates
):
    history = collect_rows(bootstrapping.train_until_target(spark, data_dir))
    best_round = max(history, key=lambda row: row["validation_accuracy"])
    assert best_round["validation_accuracy"] >= 0.7
    assert not any(row["reached_target"] for row in history[:-1])
    for index, row in enumerate(history, 1):
        assert (row["round_index"], row["records_per_category"]) == (index, 10 * index)
        assert row["train_records"] == 10 * index * templates.count()
        assert row["reached_target"] == (row["validation_accuracy"] >= 0.92)
        assert (
            row["is_best"] == (row is best_round) == (row["test_accuracy"] is not None)
        )


def test_history_contains_only_validated_rounds(spark, templates, tmp_path):
    rule = StoppingRule(1, 5, interval=2)
    schedule = SyntheticSchedule(1, increment=1)
    history_df = learning_curves.train_on_growing_synthetic_sets(
        spark, templates, str(tmp_path), rule, schedule
    )
    assert [(row.round_index, row.reached_target) for row in history_df.collect()] == [
        (2, False),
        (4, False),
    ]


def test_generation_uses_default_parallelism_for_small_record_counts(spark, data_dir):
    fields_df = generate_fields(
        Dataset(spark, data_dir).table("field_templates"), 50, seeds=(1, 2, 3)
    )
    partition_sizes = [
        row["count"]
        for row in fields_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert (
        sum(partition_sizes)
        == fields_df.select("seed", "label", "record_no").distinct().count()
    )
