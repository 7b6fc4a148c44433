"""Bootstrap a coarse-label model from templates before any real annotations are available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators import bayes, metrics
from fieldsieve.operators.classification import predict_labels
from fieldsieve.operators.features import extract_features
from fieldsieve.operators.synthetic import generate_fields
from fieldsieve.plans import learning_curves
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.models import load_model
from fieldsieve.sources.versions import latest_version


def generate_synthetic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 40 labelled synthetic records per template, with no real personal data."""
    return generate_fields(Dataset(spark, data_dir).table("field_templates")).drop(
        "seed"
    )


def train_on_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on synthetic fields only; return a per-label summary."""
    summary = bayes.summarize_labels(
        _ensure_synthetic_model(Dataset(spark, data_dir), retrain=True)
    )
    return summary.select(
        "label", "example_count", "log_prior", "term_count", "vocabulary_size"
    )


def train_until_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve on synthetic data, stopping at the target validation accuracy."""
    dataset = Dataset(spark, data_dir)
    templates = dataset.table("field_templates")
    model_dir = dataset.output_dir("grown-model")
    return learning_curves.train_on_growing_synthetic_sets(spark, templates, model_dir)


def evaluate_synthetic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the synthetic model's per-label accuracy, pooled over three new synthetic sets."""
    dataset = Dataset(spark, data_dir)
    schedule = learning_curves.SyntheticSchedule()
    fields = generate_fields(
        dataset.table("field_templates"),
        schedule.validation_records,
        schedule.validation_seeds,
    )
    features_df = extract_features(clean_records(fields))
    return metrics.compute_label_accuracy(
        predict_labels(features_df, _ensure_synthetic_model(dataset))
    )


def synthetic_model_on_real_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the synthetic model's per-label accuracy on real annotations unseen in training."""
    dataset = Dataset(spark, data_dir)
    model = _ensure_synthetic_model(dataset)
    features_df = extract_features(
        clean_records(dataset.examples("broad_label").filter(F.col("label") != ""))
    )
    by_label = metrics.compute_label_accuracy(predict_labels(features_df, model))
    in_model = F.col("label").isin(model.labels).alias("in_model")
    return by_label.select("label", "total", in_model, "correct", "accuracy")


def _ensure_synthetic_model(dataset: Dataset, retrain: bool = False) -> bayes.Model:
    model_dir = dataset.model_dir("synthetic", "field_templates")
    if not retrain and latest_version(dataset.spark, model_dir):
        return load_model(dataset.spark, model_dir)
    return learning_curves.train_on_templates(
        dataset.spark, dataset.table("field_templates"), model_dir
    )
