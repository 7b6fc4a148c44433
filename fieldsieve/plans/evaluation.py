"""Evaluate classifiers on held-out labelled fields."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.text import format_list
from fieldsieve.operators import metrics
from fieldsieve.operators.bayes import Model, count_labels
from fieldsieve.operators.classification import (
    format_candidates,
    classify,
    predict_labels,
)
from fieldsieve.operators.features import extract_features, evidence_features
from fieldsieve.operators.segmentation import learn_dictionary
from fieldsieve.operators.splitting import (
    SPLIT_SEED,
    DEFAULT_TEST_FRACTION,
    safe_split,
    stratified_split,
)
from fieldsieve.plans.training import ensure_model, fit_examples
from fieldsieve.session import materialize
from fieldsieve.sources.fields import clean_records, read_examples
from fieldsieve.sources.inputs import Source
from fieldsieve.sources.reports import write_csv, write_json_document, write_matrix
from fieldsieve.sources.schemas import FLAG_COLUMNS, TEXT_COLUMNS
from fieldsieve.sources.sheets import LabelCatalog
from fieldsieve.sources.versions import new_version

SUMMARY_SCHEMA = (
    "sample_count bigint, train_count bigint, test_count bigint, label_count bigint, "
    "stratified boolean, accuracy double, macro_f1 double, weighted_f1 double"
)


def predict_examples(
    examples: DataFrame, model: Model, labels: LabelCatalog | None
) -> DataFrame:
    """Classify labelled fields and return each prediction with its `expected_label`.

    If a label catalog is given, also add the expected and predicted categories.
    """
    records = clean_records(examples.withColumnRenamed("label", "expected_label"))
    predictions = classify(
        extract_features(records, model.dictionary), model, labels
    ).withColumns(
        {
            "predicted_label": F.col("label_id"),
            "confidence": F.col("classification_confidence"),
            "is_correct": F.col("label_id") == F.col("expected_label"),
            "top_candidates": format_candidates(),
        }
    )
    for prefix in ["expected", "predicted"] if labels else []:
        name = f"{prefix}_category"
        enriched = labels.with_entry(predictions, f"{prefix}_label", name)
        predictions = enriched.withColumn(name, F.col(name).category)
    return predictions


def evaluate(
    spark: SparkSession,
    examples: Source,
    output_dir: str,
    label_catalog: Source | None = None,
    label_column: str | None = None,
    test_size: float = DEFAULT_TEST_FRACTION,
    seed: int = SPLIT_SEED,
    dictionary: Source | None = None,
) -> DataFrame:
    """Train and evaluate a model on a train/test split, and return a one-row summary.

    With a label catalog, evaluate the boosted classifier on a stratified split. Otherwise, evaluate
    the base model on a split that tolerates rare labels. Write a new version of `output_dir` with
    `metrics.json`, the CSV tables `predictions` and `confusion_matrix`, and the excluded rows in
    `quarantine`.
    """
    labelled = read_examples(spark, examples, label_column)
    labels = None if label_catalog is None else LabelCatalog.read(spark, label_catalog)
    split = (stratified_split if labels else safe_split)(labelled, test_size, seed)
    model = fit_examples(split.side("train"), dictionary=dictionary)
    predictions = _format_predictions(
        predict_examples(split.side("test"), model, labels)
    )

    with new_version(spark, output_dir) as version:
        split.side("excluded").write.parquet(f"{version.path}/quarantine")
        saved_predictions = write_csv(predictions, f"{version.path}/predictions")
        confusion = materialize(metrics.confusion_counts(saved_predictions))
        label_counts = count_labels(split.rows.filter(F.col("side") != "excluded"))
        all_labels = sorted(label_counts)
        write_matrix(
            metrics.build_confusion_matrix(confusion, all_labels),
            ["expected_label", *all_labels],
            f"{version.path}/confusion_matrix",
        )
        split_params = {
            "stratified": split.stratified,
            "test_size": test_size,
            "seed": seed,
        }
        document = _build_metrics_document(confusion, label_counts, model, split_params)
        write_json_document(spark, document, f"{version.path}/metrics.json")
    reader = spark.read.schema(f"summary struct<{SUMMARY_SCHEMA}>")
    return reader.json(f"{version.path}/metrics.json", multiLine=True).select(
        "summary.*"
    )


def _format_predictions(predictions: DataFrame) -> DataFrame:
    label_cols = [
        "expected_label",
        "expected_category",
        "predicted_label",
        "predicted_category",
    ]
    return predictions.select(
        "example_id",
        *TEXT_COLUMNS,
        F.to_json("samples").alias("sample_values"),
        *FLAG_COLUMNS,
        *(name for name in label_cols if name in predictions.columns),
        "confidence",
        "is_correct",
        "need_review",
        "top_candidates",
        format_list("matched_patterns").alias("matched_patterns"),
        format_list(evidence_features()).alias("evidence_features"),
    )


def _build_metrics_document(
    confusion: DataFrame, label_counts: dict[str, int], model: Model, split_params: dict
) -> dict:
    """Collect the metrics for `metrics.json`. Their size is bounded by the known label count."""
    report = metrics.build_classification_report(
        confusion, sorted(label_counts)
    ).collect()
    overall = {row.row_kind: row for row in report if row.row_kind != "label"}
    pairs = metrics.confusing_pairs(confusion).filter("in_summary").drop("in_summary")
    summary = {
        "sample_count": sum(label_counts.values()),
        "train_count": model.example_count,
        "test_count": overall["accuracy"].support,
        "label_count": len(label_counts),
        **split_params,
        "accuracy": round(overall["accuracy"].f1, 4),
        "macro_f1": round(overall["macro_present"].f1, 4),
        "weighted_f1": round(overall["weighted"].f1, 4),
    }
    return {
        "summary": summary,
        "class_report": [row.asDict() for row in sorted(report)],
        "label_counts": dict(sorted(label_counts.items())),
        "confusing_pairs": [
            row.asDict() for row in pairs.orderBy("pair_rank").collect()
        ],
    }


@dataclass(frozen=True)
class Backtest:
    """Backtest results: holdout `predictions` and all labelled `examples`, both train and test."""

    predictions: DataFrame
    examples: DataFrame

    def labels(self) -> list[str]:
        return sorted(count_labels(self.examples))

    def confusion(self) -> DataFrame:
        return metrics.confusion_counts(self.predictions)

    def publish_confusion_matrix(self, output_dir: str) -> DataFrame:
        """Write the confusion matrix for all labels as CSV and return one row per cell."""
        labels = self.labels()
        matrix = materialize(metrics.build_confusion_matrix(self.confusion(), labels))
        with new_version(matrix.sparkSession, output_dir) as version:
            write_matrix(matrix, ["expected_label", *labels], version.path)
        return metrics.explode_confusion_matrix(matrix, labels)


def backtest(
    spark: SparkSession,
    examples: Source,
    label_catalog: Source,
    cutoff: datetime,
    model_dir: str,
) -> Backtest:
    """Train on annotations made before `cutoff` and predict those made at or after it.

    The model is cached in `model_dir`, so use a separate directory for each cutoff.
    """
    labelled = read_examples(spark, examples)
    is_train = F.col("labeled_at") < F.lit(cutoff)
    model = ensure_model(spark, model_dir, labelled.filter(is_train))
    valid_df = labelled.filter(F.col("label") != "")
    labels = LabelCatalog.read(spark, label_catalog)
    return Backtest(
        predict_examples(valid_df.filter(~is_train), model, labels), valid_df
    )


def compare_segmentation(
    spark: SparkSession, examples: Source, cutoff: datetime
) -> DataFrame:
    """Backtest the base model's per-label accuracy with and without Chinese word segmentation.

    The dictionary and both models are fitted only on annotations made before `cutoff`.
    """
    labelled = read_examples(spark, examples).filter(F.col("label") != "")
    is_train = F.col("labeled_at") < F.lit(cutoff)
    train_df = labelled.filter(is_train)
    test_df = clean_records(labelled.filter(~is_train))

    def evaluate_variant(variant: str, dictionary: DataFrame | None) -> DataFrame:
        model = fit_examples(train_df, dictionary=dictionary)
        by_label = metrics.compute_label_accuracy(
            predict_labels(extract_features(test_df, dictionary), model)
        )
        size = F.lit(model.vocabulary_size).cast("long")
        return by_label.select(
            F.lit(variant).alias("tokens"), "*", size.alias("vocabulary_size")
        )

    dictionary_df = materialize(learn_dictionary(clean_records(train_df)))
    return evaluate_variant("whole_runs", None).union(
        evaluate_variant("dictionary_words", dictionary_df)
    )
