"""Queries for training and inspecting models, and for classifying the field catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators import audits, bayes, boosts
from fieldsieve.operators.classification import candidate_columns, classify
from fieldsieve.operators.features import extract_features, with_patterns
from fieldsieve.plans import loose, training
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import clean_records


def check_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training examples per label and flag blank, unknown, rare or conflicting labels."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_labels(clean_records(dataset.examples()), dataset.labels())


def train_field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fine-label model; return its weights by label and term."""
    dataset = Dataset(spark, data_dir)
    model = training.train_model(
        spark, dataset.annotations(), dataset.model_dir("fine")
    )
    return bayes.get_term_weights(model).drop("label_share")


def train_broad_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the coarse-label model; return a per-label summary."""
    dataset = Dataset(spark, data_dir)
    model = training.train_model(
        spark, dataset.annotations(), dataset.model_dir("broad"), "broad_label"
    )
    return bayes.summarize_labels(model)


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted terms for each label in the fine-label model."""
    return bayes.get_top_terms(Dataset(spark, data_dir).fine_model())


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine-label model's probability for each field and label, before boosts."""
    dataset = Dataset(spark, data_dir)
    return bayes.predict_probabilities(
        extract_features(dataset.records()), dataset.fine_model(), ["field_id"]
    )


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label keywords found in each field's metadata, with their weights."""
    dataset = Dataset(spark, data_dir)
    return boosts.find_keyword_hits(dataset.records(), dataset.labels())


def label_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boost from keyword and pattern matches for each field and label."""
    dataset = Dataset(spark, data_dir)
    return boosts.compute_label_boosts(
        with_patterns(dataset.records()), dataset.labels()
    )


def classify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each field's fine label and top candidates, combining model scores and boosts."""
    dataset = Dataset(spark, data_dir)
    return classify(
        extract_features(dataset.records()), dataset.fine_model(), dataset.labels()
    ).select(
        "field_id",
        "label_id",
        "category",
        F.col("classification_confidence").alias("confidence"),
        *candidate_columns(),
        "need_review",
    )


def predict_broad_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each field's coarse category without boosts, and read back the saved predictions."""
    dataset = Dataset(spark, data_dir)
    dataset.broad_model()
    predictions = training.predict_categories(
        spark,
        dataset.catalog(),
        dataset.model_dir("broad"),
        dataset.output_dir("predictions"),
    )
    return predictions.select(
        "field_id",
        "column_name",
        "predicted_category",
        "confidence",
        F.col("top_candidates.category").alias("candidate_labels"),
        F.col("top_candidates.probability").alias("candidate_probabilities"),
        "need_review",
        "matched_patterns",
    )


def classify_loose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw labelled records in the JSON uploads, then classify all uploaded records."""
    dataset = Dataset(spark, data_dir)
    files = dataset.spread("catalog_files")
    model_dir = dataset.output_dir("loose-model")
    loose.train_on_loose_records(spark, files, model_dir)
    predictions = loose.predict_loose_records(
        spark, files, model_dir, dataset.output_dir("predictions")
    )
    return predictions.select(
        "file_id",
        "record_no",
        "column_name",
        "label",
        "feature_text",
        "predicted_category",
        "confidence",
        F.col("top_candidates.category").alias("candidate_labels"),
        F.col("top_candidates.probability").alias("candidate_probabilities"),
        "need_review",
        "matched_patterns",
        "evidence_features",
    )
