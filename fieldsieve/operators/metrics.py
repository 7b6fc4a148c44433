"""Classifier evaluation metrics for rows with an `expected_label` and a `predicted_label`.

Predictions are aggregated once into a confusion table with one row per label pair. The other
metrics are derived from that table, whose size does not depend on the number of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once, array_literal
from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.numbers import rounded_ratio, safe_ratio
from fieldsieve.operators.scale import with_global_row_number
from fieldsieve.session import materialize

LABEL_PAIR_COLUMNS = ["expected_label", "predicted_label"]
METRIC_COLUMNS = ["precision", "recall", "f1"]
MAX_SUMMARY_PAIRS = 10


def is_correct() -> Column:
    return F.col("expected_label") == F.col("predicted_label")


def accuracy(predictions: DataFrame) -> float:
    """Return the fraction of correct predictions, rounded to four decimals; 0 for empty input."""
    return predictions.agg(
        rounded_ratio(F.count_if(is_correct()), F.count("*"))
    ).first()[0]


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the `example_count` for each observed label pair."""
    return predictions.groupBy(*LABEL_PAIR_COLUMNS).agg(
        F.count("*").alias("example_count")
    )


def _pad_confusion_counts(confusion_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Append a zero-count diagonal entry to the confusion table for each of `labels`."""
    label = array_literal(list(labels), "string")[F.col("id")]
    diagonal_df = confusion_df.sparkSession.range(0, len(labels), numPartitions=1)
    return confusion_df.union(diagonal_df.select(label, label, F.lit(0)))


def build_confusion_matrix(confusion_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build the confusion matrix: one row per expected label, with `counts` by predicted label."""
    count = F.col("example_count")
    entries = F.collect_list(F.when(count > 0, F.struct("predicted_label", count)))
    grouped_df = (
        _pad_confusion_counts(confusion_df, labels)
        .groupBy("expected_label")
        .agg(entries.alias("seen"))
    )
    counts = bind_once(
        F.map_from_entries("seen"),
        lambda count_by_label: F.transform(
            array_literal(list(labels), "string"),
            lambda label: F.coalesce(count_by_label[label], F.lit(0)),
        ),
    )
    return grouped_df.select("expected_label", counts.alias("counts"))


def explode_confusion_matrix(matrix_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode the output of `build_confusion_matrix` into one row per cell, including zeros."""
    cell = F.posexplode_outer("counts").alias("place", "example_count")
    cells = matrix_df.select("expected_label", cell)
    predicted = array_literal(list(labels), "string")[F.col("place")]
    return cells.select(
        "expected_label", predicted.alias("predicted_label"), "example_count"
    )


def build_classification_report(
    confusion_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support for each label, plus four summary rows.

    `macro` averages over all `labels` and `macro_present` over those that were expected or
    predicted. `weighted` weights by support, and `accuracy` is the fraction of correct predictions.
    """
    count = F.col("example_count")
    label_roles = F.array(
        named_struct(label=F.col("expected_label"), is_expected=F.lit(True)),
        named_struct(label=F.col("predicted_label"), is_expected=F.lit(False)),
    )
    label_counts = (
        _pad_confusion_counts(confusion_df, labels)
        .select("*", F.inline(label_roles))
        .groupBy("label")
        .agg(
            _sum_where(F.col("is_expected"), count).alias("support"),
            _sum_where(~F.col("is_expected"), count).alias("predicted"),
            _sum_where(F.col("is_expected") & is_correct(), count).alias("correct"),
        )
    )
    support = F.col("support")
    predicted = F.col("predicted")
    correct = F.col("correct")
    label_metrics = materialize(
        label_counts.withColumns(
            {
                "row_kind": F.lit("label"),
                "precision": safe_ratio(correct, predicted),
                "recall": safe_ratio(correct, support),
                "f1": safe_ratio(2 * correct, support + predicted),
            }
        )
    )
    averages = {
        "macro": lambda metric: F.avg(metric),
        "macro_present": lambda metric: safe_ratio(
            F.sum(metric), F.count_if(support + predicted > 0)
        ),
        "weighted": lambda metric: safe_ratio(
            F.sum(F.col(metric) * support), F.sum(support)
        ),
        "accuracy": lambda _: safe_ratio(F.sum(correct), F.sum(support)),
    }
    summary_rows = (
        named_struct(
            row_kind=F.lit(kind),
            label=F.lit(""),
            **{name: average(name) for name in METRIC_COLUMNS},
        )
        for kind, average in averages.items()
    )
    summary_df = label_metrics.agg(
        F.array(*summary_rows).alias("rows"), F.sum(support).alias("support")
    )
    columns = ["row_kind", "label", *METRIC_COLUMNS, "support"]
    return label_metrics.select(*columns).union(
        summary_df.select(F.inline_outer("rows"), "support")
    )


def confusing_pairs(confusion_df: DataFrame) -> DataFrame:
    """Rank misclassified label pairs by descending frequency."""
    errors_df = confusion_df.filter(~is_correct()).withColumnRenamed(
        "example_count", "confusion_count"
    )
    ranked_df = with_global_row_number(
        errors_df, [F.desc("confusion_count"), *LABEL_PAIR_COLUMNS], "pair_rank"
    )
    rank = F.col("pair_rank")
    return ranked_df.withColumns(
        {"pair_rank": rank.cast("int"), "in_summary": rank <= MAX_SUMMARY_PAIRS}
    )


def compute_label_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute `total`, `correct` and `accuracy` per expected label, plus `overall_accuracy`."""
    by_label = predictions.groupBy(F.col("expected_label").alias("label"))
    label_counts = materialize(
        by_label.agg(
            F.count("*").alias("total"), F.count_if(is_correct()).alias("correct")
        )
    )
    correct, total = F.col("correct"), F.col("total")
    overall_accuracy = label_counts.agg(
        rounded_ratio(F.sum(correct), F.sum(total))
    ).first()[0]
    return label_counts.withColumns(
        {
            "accuracy": rounded_ratio(correct, total),
            "overall_accuracy": F.lit(overall_accuracy),
        }
    )


def sweep_review_thresholds(
    predictions: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Count the predictions sent to review and the errors missed at each review threshold."""
    basis_points = F.rint(F.col("confidence") * 10_000).alias("basis_points")
    histogram = predictions.groupBy(
        basis_points, is_correct().alias("is_right")
    ).count()
    count = F.col("count")
    is_right = F.col("is_right")

    def build_threshold_stats(threshold_pct: int) -> Column:
        requires_review = F.col("basis_points") < threshold_pct * 100
        return named_struct(
            threshold_pct=F.lit(threshold_pct),
            review_count=_sum_where(requires_review, count),
            errors_caught=_sum_where(requires_review & ~is_right, count),
        )

    threshold_stats = histogram.agg(
        F.array(*map(build_threshold_stats, threshold_pcts)).alias("outcomes"),
        _sum_where(F.lit(True), count).alias("total"),
        _sum_where(~is_right, count).alias("errors"),
    ).select("total", "errors", F.inline_outer("outcomes"))
    accepted_count = F.col("total") - F.col("review_count")
    errors_passed = F.col("errors") - F.col("errors_caught")
    return threshold_stats.select(
        "threshold_pct",
        "review_count",
        accepted_count.alias("accepted_count"),
        "errors_caught",
        errors_passed.alias("errors_passed"),
        F.try_divide(accepted_count - errors_passed, accepted_count).alias(
            "accepted_accuracy"
        ),
    )


def measure_boost_effect(predictions: DataFrame) -> DataFrame:
    """Compare predictions with the unboosted model's `plain_label` for each expected label."""
    is_baseline_correct = F.col("plain_label") == F.col("expected_label")
    return predictions.groupBy("expected_label").agg(
        F.count("*").alias("support"),
        F.count_if(is_baseline_correct).alias("plain_correct"),
        F.count_if(is_correct()).alias("boosted_correct"),
        F.count_if(F.col("plain_label") != F.col("predicted_label")).alias(
            "changed_count"
        ),
        F.count_if(is_correct() & ~is_baseline_correct).alias("helped_count"),
        F.count_if(~is_correct() & is_baseline_correct).alias("harmed_count"),
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
