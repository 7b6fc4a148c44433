"""Training and prediction jobs for raw records that client applications upload as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators.bayes import Model, ModelSettings, fit
from fieldsieve.operators.classification import classify
from fieldsieve.operators.documents import prediction_report
from fieldsieve.operators.features import extract_loose_features
from fieldsieve.sources import uploads
from fieldsieve.sources.inputs import Source
from fieldsieve.sources.models import load_model, write_model
from fieldsieve.sources.reports import write_json
from fieldsieve.sources.versions import Version, new_version


def train_on_loose_records(
    spark: SparkSession,
    files: Source,
    model_dir: str,
    settings: ModelSettings = ModelSettings(),
) -> Model:
    """Train and save a model on the labelled records. Invalid files go to `quarantine`."""
    with new_version(spark, model_dir) as version:
        labelled = _records(spark, files, version).filter(F.col("label") != "")
        write_model(fit(extract_loose_features(labelled), settings), version)
    return load_model(spark, model_dir)


def predict_loose_records(
    spark: SparkSession, files: Source, model_dir: str, output_dir: str, top_k: int = 0
) -> DataFrame:
    """Classify every record with a saved model, and publish `predictions` and `quarantine`."""
    model = load_model(spark, model_dir)
    with new_version(spark, output_dir) as version:
        features_df = extract_loose_features(
            _records(spark, files, version), model.dictionary
        )
        classified = classify(features_df, model, top_k=top_k)
        report = prediction_report(classified, ["file_id", "record_no", "label"])
        return write_json(report, f"{version.path}/predictions")


def _records(spark: SparkSession, files: Source, version: Version) -> DataFrame:
    documents = uploads.read_uploads(spark, files).filter(
        uploads.upload_format() == "json"
    )
    rejected = uploads.refused_uploads(uploads.parse_uploads(documents), documents)
    rejected.write.parquet(f"{version.path}/quarantine")
    return uploads.loose_records(documents)
