"""Save and load models, storing tables as Parquet and metadata in the manifest."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from fieldsieve.operators.bayes import (
    VOCABULARY_SCHEMA,
    LabelStats,
    Model,
    ModelSettings,
)
from fieldsieve.sources.versions import Version, current_version, new_version


def write_model(model: Model, version: Version) -> None:
    """Write `model` into an unpublished version, so that other files can be published with it."""
    model.vocabulary.write.parquet(f"{version.path}/vocabulary")
    if model.dictionary is not None:
        model.dictionary.select("word").write.parquet(f"{version.path}/dictionary")
    version.details.update(
        has_dictionary=model.dictionary is not None,
        vocabulary_size=model.vocabulary_size,
        vocabulary_bytes=model.vocabulary_bytes,
        classes=[asdict(label) for label in model.classes],
        settings=asdict(model.settings),
    )


def save_model(model: Model, model_dir: str) -> None:
    """Publish `model` as the latest version in `model_dir`."""
    with new_version(model.vocabulary.sparkSession, model_dir) as version:
        write_model(model, version)


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the latest model from `model_dir`, using defaults for any missing settings."""
    version = current_version(spark, model_dir)
    has_dictionary = version.details.get("has_dictionary")
    return Model(
        vocabulary=spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{version.path}/vocabulary"
        ),
        vocabulary_size=version.details["vocabulary_size"],
        vocabulary_bytes=version.details["vocabulary_bytes"],
        classes=[LabelStats(**label) for label in version.details["classes"]],
        settings=ModelSettings(**version.details.get("settings", {})),
        dictionary=(
            spark.read.parquet(f"{version.path}/dictionary") if has_dictionary else None
        ),
    )
