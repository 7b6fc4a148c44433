"""Learning curves: train on increasingly large synthetic or real datasets, with early stopping."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.json_text import named_struct
from fieldsieve.operators import metrics
from fieldsieve.operators.bayes import Model, fit
from fieldsieve.operators.classification import predict_labels
from fieldsieve.operators.features import extract_features
from fieldsieve.operators.scale import get_rows_at_ranks
from fieldsieve.operators.synthetic import generate_fields
from fieldsieve.plans.training import fit_examples
from fieldsieve.session import materialize
from fieldsieve.sources.fields import clean_records, read_examples
from fieldsieve.sources.inputs import Source, read_source
from fieldsieve.sources.models import load_model, write_model
from fieldsieve.sources.reports import write_json, write_json_document
from fieldsieve.sources.versions import new_version

HISTORY_SCHEMA = (
    "round_index int, train_records bigint, validation_accuracy double, reached_target boolean, "
    "is_best boolean, test_accuracy double"
)


@dataclass(frozen=True)
class StoppingRule:
    """Stop at `target` accuracy or after `max_rounds`, validating every `interval` rounds."""

    target: float = 0.92
    max_rounds: int = 8
    interval: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.target <= 1:
            raise ValueError("The target accuracy must be above 0 and at most 1")
        if min(self.max_rounds, self.interval) < 1:
            raise ValueError("The limit and the validation interval must be at least 1")
        if self.interval > self.max_rounds:
            raise ValueError(
                "No model would be validated: the interval exceeds the limit"
            )


@dataclass(frozen=True)
class SyntheticSchedule:
    """Per-template record counts and seeds for the synthetic train, validation and test sets."""

    initial_records: int = 10
    increment: int = 10
    train_seed: int = 42
    validation_records: int = 8
    validation_seeds: Sequence[int] = (2024, 2025, 2026)
    test_records: int = 12
    test_seed: int = 9001
    samples_per_record: int = 3

    def __post_init__(self) -> None:
        counts = [
            self.initial_records,
            self.increment,
            self.validation_records,
            self.test_records,
        ]
        if min(*counts, len(self.validation_seeds), self.samples_per_record) < 1:
            raise ValueError(
                "Record counts, the increment and the seed count must be at least 1"
            )


def train_on_templates(
    spark: SparkSession,
    templates: Source,
    model_dir: str,
    records_per_label: int = 60,
    seed: int = 42,
    samples_per_record: int = 3,
    export_records: bool = False,
) -> Model:
    """Train and save a model on synthetic fields; optionally export them as JSON to `records`."""
    templates = read_source(spark, templates)
    fields = generate_fields(templates, records_per_label, [seed], samples_per_record)
    with new_version(spark, model_dir) as version:
        write_model(fit_examples(fields), version)
        if export_records:
            write_json(fields, f"{version.path}/records")
    return load_model(spark, model_dir)


def train_on_growing_synthetic_sets(
    spark: SparkSession,
    templates: Source,
    model_dir: str,
    rule: StoppingRule = StoppingRule(),
    schedule: SyntheticSchedule = SyntheticSchedule(),
) -> DataFrame:
    """Train on a new, larger synthetic set each round; save the best model and return the history."""
    templates = read_source(spark, templates)

    def generate_examples(count: int, seeds: Sequence[int]) -> DataFrame:
        fields = generate_fields(templates, count, seeds, schedule.samples_per_record)
        return extract_features(clean_records(fields)).select("label", "feature_text")

    def records_per_template(round_index):
        return schedule.initial_records + (round_index - 1) * schedule.increment

    history = _train_with_early_stopping(
        training=lambda i: generate_examples(
            records_per_template(i), [schedule.train_seed + i]
        ),
        validation=materialize(
            generate_examples(schedule.validation_records, schedule.validation_seeds)
        ),
        test=generate_examples(schedule.test_records, [schedule.test_seed]),
        rule=rule,
        model_dir=model_dir,
        validation_sets=len(schedule.validation_seeds),
    )
    record_count = records_per_template(F.col("round_index").cast("long")).alias(
        "records_per_category"
    )
    return history.select("round_index", record_count, *history.columns[1:])


def train_on_growing_history(
    spark: SparkSession,
    examples: Source,
    model_dir: str,
    validation_from: datetime,
    test_from: datetime,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Estimate how many annotations are needed by training on an expanding window, oldest first.

    The training pool ends before `validation_from`, and the test set starts at `test_from`.
    """
    labelled = read_examples(spark, examples).filter(F.col("label") != "")
    labeled_at = F.col("labeled_at")
    period = (
        F.when(labeled_at < F.lit(validation_from), "pool")
        .when(labeled_at < F.lit(test_from), "validation")
        .otherwise("test")
    )
    sort_key = named_struct(
        micros=F.unix_micros(labeled_at), example_id=F.col("example_id")
    )
    features_df = extract_features(clean_records(labelled)).select(
        "label", "feature_text", period.alias("period"), sort_key.alias("arrival")
    )
    features_df = materialize(features_df)
    row_counts = dict(features_df.groupBy("period").count().collect())
    periods = ["pool", "validation", "test"]
    splits = {name: features_df.filter(F.col("period") == name) for name in periods}
    if empty := [name for name in splits if name not in row_counts]:
        raise ValueError(
            f"No annotations fall into the period of the {' or '.join(empty)} set"
        )

    def train_size(round_index: int) -> int:
        return math.ceil(row_counts["pool"] * round_index / rule.max_rounds)

    boundary_rows = get_rows_at_ranks(
        splits["pool"].select("arrival"), map(train_size, range(1, rule.max_rounds + 1))
    )

    def get_training_set(round_index: int) -> DataFrame:
        last_key = boundary_rows[train_size(round_index)].arrival.asDict()
        upper_bound = named_struct(
            **{name: F.lit(value) for name, value in last_key.items()}
        )
        return splits["pool"].filter(F.col("arrival") <= upper_bound)

    return _train_with_early_stopping(
        get_training_set, splits["validation"], splits["test"], rule, model_dir
    )


def _train_with_early_stopping(
    training: Callable[[int], DataFrame],
    validation: DataFrame,
    test: DataFrame,
    rule: StoppingRule,
    model_dir: str,
    validation_sets: int = 1,
) -> DataFrame:
    """Train until `rule` is met, publish the best model and `history.json`, and return the history.

    Each model is trained from scratch, so rounds without validation are skipped. The test set is
    evaluated once, after model selection, to avoid leakage.
    """
    spark = validation.sparkSession
    models, scores = {}, {}
    for round_index in range(rule.interval, rule.max_rounds + 1, rule.interval):
        models[round_index] = fit(training(round_index))
        scores[round_index] = metrics.accuracy(
            predict_labels(validation, models[round_index])
        )
        if scores[round_index] >= rule.target:
            break

    best_round = max(scores, key=scores.get)
    test_accuracy = metrics.accuracy(predict_labels(test, models[best_round]))
    history = {
        round_index: {
            "round_index": round_index,
            "train_records": models[round_index].example_count,
            "validation_sets": validation_sets,
            "validation_accuracy": score,
            "reached_target": score >= rule.target,
            "is_best": round_index == best_round,
            "test_accuracy": test_accuracy if round_index == best_round else None,
        }
        for round_index, score in scores.items()
    }
    document = {
        "rule": asdict(rule),
        "outcome": history[best_round],
        "history": list(history.values()),
    }
    with new_version(spark, model_dir) as version:
        write_model(models[best_round], version)
        write_json_document(spark, document, f"{version.path}/history.json")
    reader = spark.read.schema(f"history array<struct<{HISTORY_SCHEMA}>>")
    return reader.json(f"{version.path}/history.json", multiLine=True).select(
        F.inline("history")
    )
