"""Queries for evaluating classifiers on labelled fields, using random splits and backtests."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators import metrics, splitting
from fieldsieve.plans import evaluation
from fieldsieve.plans.learning_curves import train_on_growing_history
from fieldsieve.plans.retraining import preview_retraining
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import read_examples

# Backtests train on annotations before TRAINING_ENDS. The final test set starts at TEST_BEGINS.
TRAINING_ENDS = datetime(2025, 3, 1, tzinfo=UTC)
TEST_BEGINS = datetime(2025, 3, 16, tzinfo=UTC)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's assignment in a reproducible train/test split stratified by label."""
    examples = read_examples(spark, Dataset(spark, data_dir).table("labeled_fields"))
    is_excluded = (F.col("side") == "excluded").alias("is_excluded")
    assignments = splitting.stratified_split(examples).rows
    return assignments.select("example_id", "label", is_excluded, "side")


def safe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train/test splits for the fine and coarse labels, each stratified if possible."""
    annotations = Dataset(spark, data_dir).table("labeled_fields")

    def split_by(label_column: str) -> DataFrame:
        split = splitting.safe_split(read_examples(spark, annotations, label_column))
        return split.rows.filter(F.col("label") != "").select(
            F.lit(label_column).alias("label_column"),
            "example_id",
            "label",
            F.lit(split.stratified).alias("stratified"),
            F.lit(split.test_count).cast("long").alias("test_count"),
            "side",
        )

    return split_by("label_id").union(split_by("broad_label"))


def evaluate_field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and F1 for the boosted fine-label classifier on a stratified holdout set."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output_dir("evaluation")
    labels = dataset.table("label_catalog")
    return evaluation.evaluate(spark, dataset.annotations(), output_dir, labels).drop(
        "stratified"
    )


def evaluate_broad_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and F1 for the coarse-label model, which needs no label catalog."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output_dir("evaluation")
    return evaluation.evaluate(
        spark, dataset.annotations(), output_dir, label_column="broad_label"
    )


def grow_training_until_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve on real annotations, stopping at the target validation accuracy."""
    dataset = Dataset(spark, data_dir)
    model_dir = dataset.output_dir("grown-model")
    cutoffs = (TRAINING_ENDS, TEST_BEGINS)
    return train_on_growing_history(spark, dataset.annotations(), model_dir, *cutoffs)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict annotations from the cutoff onwards with a model trained on the earlier ones."""
    return _run_backtest(Dataset(spark, data_dir)).predictions.select(
        "example_id",
        "table_name",
        "column_name",
        "expected_label",
        "expected_category",
        "predicted_label",
        "predicted_category",
        "confidence",
        "is_correct",
        "need_review",
        "top_candidates",
        "matched_patterns",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backtest confusion matrix as CSV and return the count for each label pair."""
    dataset = Dataset(spark, data_dir)
    return _run_backtest(dataset).publish_confusion_matrix(
        dataset.output_dir("confusion-matrix")
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest's precision, recall and F1 per label, with their averages."""
    result = _run_backtest(Dataset(spark, data_dir))
    return metrics.build_classification_report(result.confusion(), result.labels())


def confusing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the backtest's misclassified label pairs by descending frequency."""
    return metrics.confusing_pairs(_run_backtest(Dataset(spark, data_dir)).confusion())


def review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manual review workload with missed errors at each review threshold."""
    return metrics.sweep_review_thresholds(
        _run_backtest(Dataset(spark, data_dir)).predictions
    )


def boost_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-label effect of keyword and pattern boosts relative to the base model."""
    return metrics.measure_boost_effect(
        _run_backtest(Dataset(spark, data_dir)).predictions
    )


def segmentation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-label accuracy with and without word segmentation of Chinese comments."""
    annotations = Dataset(spark, data_dir).annotations()
    return evaluation.compare_segmentation(spark, annotations, TRAINING_ENDS)


def retrain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields whose results change when the backtest model is retrained on all annotations."""
    dataset = Dataset(spark, data_dir)
    train_df = dataset.annotations().filter(F.col("labeled_at") < F.lit(TRAINING_ENDS))
    baseline_config = replace(
        dataset.setup(), model_dir=dataset.model_dir("backtest"), examples=train_df
    )
    new_model_dir = dataset.output_dir("retrained-model")
    return preview_retraining(
        spark, dataset.catalog(), baseline_config, dataset.annotations(), new_model_dir
    )


def _run_backtest(dataset: Dataset) -> evaluation.Backtest:
    labels = dataset.table("label_catalog")
    model_dir = dataset.model_dir("backtest")
    return evaluation.backtest(
        dataset.spark, dataset.annotations(), labels, TRAINING_ENDS, model_dir
    )
