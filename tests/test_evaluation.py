"""Tests for train/test splits, evaluation reports and expanding-window training."""

from __future__ import annotations

import json
import math
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from fieldsieve.operators.splitting import safe_split, stratified_split
from fieldsieve.plans.evaluation import evaluate
from fieldsieve.plans.learning_curves import StoppingRule, train_on_growing_history
from fieldsieve.queries import evaluating
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.models import load_model
from fieldsieve.sources.versions import current_version
from tests.support import (
    EXAMPLES,
    make_timestamp,
    collect_by_key,
    read_csv_rows,
    collect_rows,
    make_table,
)


def make_labelled_df(spark, labels):
    return spark.createDataFrame(
        list(enumerate(labels)), "example_id long, label string"
    )


def assert_stratified(rows: list[dict], test_count: int) -> None:
    label_counts = Counter(row["label"] for row in rows)
    test_label_counts = Counter(row["label"] for row in rows if row["side"] == "test")
    quotas = {
        label: Fraction(count * test_count, len(rows))
        for label, count in label_counts.items()
    }
    assert test_label_counts.total() == test_count
    assert all(
        test_label_counts[label] - math.floor(quotas[label]) in (0, 1)
        for label in quotas
    )
    rounded_up_remainders = [
        quotas[label] % 1
        for label in quotas
        if test_label_counts[label] > quotas[label]
    ]
    rounded_down_remainders = [
        quotas[label] % 1
        for label in quotas
        if test_label_counts[label] <= quotas[label]
    ]
    assert min(rounded_up_remainders, default=1) >= max(
        rounded_down_remainders, default=0
    )


def test_stratified_split_preserves_label_proportions(spark, data_dir):
    rows = collect_rows(evaluating.stratified_split(spark, data_dir))
    label_counts = Counter(row["label"] for row in rows)
    for row in rows:
        assert row["is_excluded"] == (
            row["label"] == "" or label_counts[row["label"]] == 1
        )
    eligible_rows = [row for row in rows if row["side"] != "excluded"]
    assert_stratified(eligible_rows, math.ceil(Fraction(2, 5) * len(eligible_rows)))


def test_safe_split_stratifies_when_possible(spark, data_dir):
    all_rows = collect_rows(evaluating.safe_split(spark, data_dir))
    for column in ("label_id", "broad_label"):
        rows = [row for row in all_rows if row["label_column"] == column]
        test_count = math.ceil(Fraction(2, 5) * len(rows))
        can_stratify = min(Counter(row["label"] for row in rows).values()) > 1
        assert {(r["stratified"], r["test_count"]) for r in rows} == {
            (can_stratify, test_count)
        }
        assert_stratified(
            rows if can_stratify else [r | {"label": ""} for r in rows], test_count
        )


def test_split_depends_on_seed_but_not_row_or_id_order(spark):
    examples_df = make_labelled_df(spark, ["hot"] * 4000 + ["é", "Z", "𠀾", "Ｚ"] * 5)
    assignments = collect_by_key(stratified_split(examples_df).rows, "example_id")
    assert_stratified(list(assignments.values()), 1608)
    assert sum(assignments[n]["side"] == "test" for n in range(2000)) == pytest.approx(
        800, abs=60
    )
    assert (
        collect_by_key(stratified_split(examples_df.repartition(5)).rows, "example_id")
        == assignments
    )
    assert (
        collect_by_key(stratified_split(examples_df, seed=1).rows, "example_id")
        != assignments
    )


@pytest.mark.parametrize(
    ("labels", "size", "stratified", "test_count"),
    [
        ("aabbcc", 0.1, True, 3),
        ("aaabbb", 0.99, True, 4),
        ("aaaabbbb", 3, True, 3),
        ("aab", 99, False, 2),
        ("ab", 0.01, False, 1),
    ],
)
def test_safe_split_keeps_train_and_test_sets_non_empty(
    spark, labels, size, stratified, test_count
):
    split = safe_split(make_labelled_df(spark, [*labels, ""]), size)
    assert (split.stratified, split.test_count) == (stratified, test_count)
    assert (split.side("test").count(), split.side("excluded").count()) == (
        test_count,
        1,
    )


def test_invalid_splits_are_rejected(spark):
    with pytest.raises(ValueError, match="at least two"):
        safe_split(make_labelled_df(spark, ["a", ""]))
    with pytest.raises(ValueError, match="test size"):
        stratified_split(make_labelled_df(spark, "aa"), 1.5)
    assert stratified_split(make_labelled_df(spark, "ab")).side("excluded").count() == 2


@pytest.mark.parametrize("label_column", ["label_id", "broad_label"])
def test_metrics_match_the_written_predictions(spark, data_dir, tmp_path, label_column):
    dataset = Dataset(spark, data_dir)
    is_fine_grained = label_column == "label_id"
    label_catalog_df = dataset.table("label_catalog") if is_fine_grained else None
    (summary,) = collect_rows(
        evaluate(
            spark, dataset.annotations(), str(tmp_path), label_catalog_df, label_column
        )
    )
    report_dir = current_version(spark, str(tmp_path)).path

    header, *rows = read_csv_rows(f"{report_dir}/predictions")
    expected, predicted = (
        [row[header.index(name)] for row in rows]
        for name in ("expected_label", "predicted_label")
    )
    pair_counts = Counter(zip(expected, predicted))
    f1 = {
        x: 2 * pair_counts[x, x] / (expected + predicted).count(x)
        for x in {*expected, *predicted}
    }
    assert (
        summary["test_count"]
        == len(rows)
        == summary["sample_count"] - summary["train_count"]
    )
    assert (
        summary["accuracy"]
        == round(sum(pair_counts[x, x] for x in f1) / len(rows), 4)
        >= 0.7
    )
    assert summary["macro_f1"] == round(sum(f1.values()) / len(f1), 4)
    assert summary["weighted_f1"] == round(sum(map(f1.get, expected)) / len(rows), 4)

    (_, *labels), *matrix = read_csv_rows(f"{report_dir}/confusion_matrix")
    assert labels == sorted(labels) and len(labels) == summary["label_count"]
    assert matrix == [
        [row, *(str(pair_counts[row, column]) for column in labels)] for row in labels
    ]
    metrics = json.loads(Path(report_dir, "metrics.json").read_text(encoding="utf-8"))
    misclassification_counts = sorted(
        (count for (a, b), count in pair_counts.items() if a != b), reverse=True
    )
    assert [
        pair["confusion_count"] for pair in metrics["confusing_pairs"]
    ] == misclassification_counts[:10]
    quarantined_count = spark.read.parquet(f"{report_dir}/quarantine").count()
    assert (
        quarantined_count + sum(metrics["label_counts"].values())
        == dataset.annotations().count()
    )

    query = (
        evaluating.evaluate_field_classifier
        if is_fine_grained
        else evaluating.evaluate_broad_classifier
    )
    assert collect_rows(query(spark, data_dir))[0].items() <= summary.items()


def test_five_examples_per_label_reach_target_accuracy_with_a_label_catalog(
    spark, tmp_path
):
    examples_path = EXAMPLES / "labelled_fields.csv"
    labels_path = EXAMPLES / "labels.csv"
    assert (
        evaluate(spark, examples_path, str(tmp_path), labels_path).first().accuracy
        >= 0.7
    )


def test_training_stops_at_the_first_window_that_meets_the_target(spark, tmp_path):
    days_by_label = {"a": [1, 2, 3, 20, 30], "b": [4, 5, 6, 7, 8, 20, 30]}
    rows = [
        {"column_name": x, "label_id": x, "labeled_at": make_timestamp(d)}
        for x in days_by_label
        for d in days_by_label[x]
    ]
    examples_df = make_table(spark, "labeled_fields", rows)
    model_dir = str(tmp_path)
    stopping_rule = StoppingRule(max_rounds=4)
    history_df = train_on_growing_history(
        spark,
        examples_df,
        model_dir,
        make_timestamp(10),
        make_timestamp(25),
        stopping_rule,
    )
    assert history_df.collect() == [
        (1, 2, 0.5, False, False, None),
        (2, 4, 1.0, True, True, 1.0),
    ]
    assert load_model(spark, model_dir).example_count == 4
    with pytest.raises(ValueError, match="validation set"):
        train_on_growing_history(
            spark, examples_df, model_dir, make_timestamp(21), make_timestamp(25)
        )
