"""Train models on labelled fields and run predictions with saved models."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators.bayes import Model, ModelSettings, fit
from fieldsieve.operators.classification import classify
from fieldsieve.operators.documents import prediction_report
from fieldsieve.operators.features import extract_features
from fieldsieve.operators.segmentation import learn_dictionary
from fieldsieve.sources.fields import clean_records, read_examples, read_fields
from fieldsieve.sources.inputs import Source, read_source
from fieldsieve.sources.models import load_model, write_model
from fieldsieve.sources.reports import write_json
from fieldsieve.sources.versions import latest_version, new_version, publish_table

log = logging.getLogger(__name__)


def build_dictionary(
    spark: SparkSession, fields: Source, dictionary_dir: str
) -> DataFrame:
    """Learn Chinese words from field comments and publish them as a `dictionary` for training."""
    dictionary_df = learn_dictionary(clean_records(read_fields(spark, fields)))
    return publish_table(dictionary_df, dictionary_dir)


def fit_examples(
    examples: DataFrame,
    settings: ModelSettings = ModelSettings(),
    dictionary: Source | None = None,
) -> Model:
    """Fit a model on exported rows without saving it. Every row must have a `label`."""
    words = (
        None if dictionary is None else read_source(examples.sparkSession, dictionary)
    )
    return replace(
        fit(extract_features(clean_records(examples), words), settings),
        dictionary=words,
    )


def train_model(
    spark: SparkSession,
    examples: Source,
    model_dir: str,
    label_column: str | None = None,
    settings: ModelSettings = ModelSettings(),
    dictionary: Source | None = None,
) -> Model:
    """Train on labelled fields, publish a new version in `model_dir` and return the saved model.

    Rows with an empty label are excluded and written to `quarantine` alongside the model. If given,
    `dictionary` is a table with a `word` column, used to segment Chinese comments during both
    training and prediction.
    """
    labelled = read_examples(spark, examples, label_column)
    has_label = F.col("label") != ""
    model = fit_examples(labelled.filter(has_label), settings, dictionary)
    with new_version(spark, model_dir) as version:
        labelled.filter(~has_label).write.parquet(f"{version.path}/quarantine")
        write_model(model, version)
    log.info(
        "Trained on %d records and saved the model in %s",
        model.example_count,
        version.path,
    )
    return load_model(spark, model_dir)


def ensure_model(
    spark: SparkSession,
    model_dir: str,
    examples: Source | None = None,
    label_column: str | None = None,
    retrain: bool = False,
    dictionary: Source | None = None,
) -> Model:
    """Load the model from `model_dir`, training it first if none exists or `retrain` is set."""
    if not retrain and latest_version(spark, model_dir):
        return load_model(spark, model_dir)
    if examples is None:
        raise ValueError(
            f"A model must be trained for {model_dir}, but no examples were given"
        )
    return train_model(spark, examples, model_dir, label_column, dictionary=dictionary)


def predict_categories(
    spark: SparkSession, fields: Source, model_dir: str, output_dir: str, top_k: int = 0
) -> DataFrame:
    """Predict labels with a saved model, without boosts; publish them as JSON and return them.

    If `top_k` is 0, use the candidate count saved with the model.
    """
    records = clean_records(read_fields(spark, fields))
    model = load_model(spark, model_dir)
    classified = classify(
        extract_features(records, model.dictionary), model, top_k=top_k
    )
    with new_version(spark, output_dir) as version:
        return write_json(prediction_report(classified), version.path)
