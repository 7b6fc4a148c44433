"""Queries that run the streaming jobs until all of a table's available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.queries.dataset import Dataset
from fieldsieve.streaming import grading, scanning


def stream_analyze_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze catalog fields as they arrive and return each field's verdict."""
    dataset = Dataset(spark, data_dir)
    fields_df = dataset.stream("field_catalog")
    output_dir = dataset.output_dir("stream")
    grading.start_analysis(fields_df, dataset.analyzer(), output_dir).awaitTermination()
    return grading.read_analysis(spark, output_dir).select(
        "field_id",
        "label_id",
        "classification_confidence",
        "level",
        "grading_confidence",
        "requires_review",
        "matched_rules",
        "controls",
    )


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each change that makes a field match an L4 rule or require review."""
    dataset = Dataset(spark, data_dir)
    changes_df = dataset.stream("field_changes")
    output_dir = dataset.output_dir("stream")
    grading.start_alerts(changes_df, dataset.rule_book(), output_dir).awaitTermination()
    return grading.read_alerts(spark, output_dir)


def stream_latest_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's latest advised level, enforcing the rule-based minimum level."""
    dataset = Dataset(spark, data_dir)
    replies_df = dataset.stream("advisor_replies")
    output_dir = dataset.output_dir("stream")
    grading.start_advice(
        replies_df, dataset.catalog(), dataset.rule_book(), output_dir
    ).awaitTermination()
    return grading.read_advised_grades(spark, output_dir).drop("received_at")


def stream_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's value profile, updated incrementally as scanned cells arrive."""
    dataset = Dataset(spark, data_dir)
    cells_df = dataset.stream("column_values")
    output_dir = dataset.output_dir("stream")
    scanning.start_profiles(cells_df, output_dir).awaitTermination()
    return scanning.read_profiles(spark, output_dir)


def stream_daily_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and fields matching each pattern per scan day, including late data."""
    dataset = Dataset(spark, data_dir)
    cells_df = dataset.stream("column_values")
    output_dir = dataset.output_dir("stream")
    scanning.start_daily_counts(cells_df, output_dir).awaitTermination()
    return scanning.read_daily_counts(spark, output_dir)
