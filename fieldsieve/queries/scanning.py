"""Queries that scan and profile actual field values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions import profiles
from fieldsieve.functions.text import null_to_empty
from fieldsieve.operators import profiling, sampling, scanning
from fieldsieve.operators.features import with_sample_profile
from fieldsieve.operators.warehouse import (
    TEXT_AND_INTEGER_TYPES,
    limit_partition_size,
    unpivot_tables,
)
from fieldsieve.queries.dataset import Dataset
from fieldsieve.session import materialize
from fieldsieve.sources.versions import publish_table


def scan_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scanned cells that match each sensitive pattern, per field."""
    return scanning.scan_cells(Dataset(spark, data_dir).cells())


def scan_text_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts matching each pattern: documents by source, chats by role, and web pages."""
    dataset = Dataset(spark, data_dir)

    def load_corpus(name: str, group_col: Column | str, text_col: str) -> DataFrame:
        key_cols = [
            F.lit(name).alias("corpus"),
            null_to_empty(group_col).alias("group_name"),
        ]
        return dataset.spread(name).select(*key_cols, F.col(text_col).alias("text"))

    corpora = [
        load_corpus("documents", "source", "text"),
        load_corpus("pages", F.lit(""), "html"),
        load_corpus("conversations", "role", "text"),
    ]
    texts_df = reduce(DataFrame.union, corpora)
    hits_df = scanning.count_pattern_hits(texts_df, "text", ["corpus", "group_name"])
    text_count = F.col("value_count").alias("text_count")
    return hits_df.select(
        "corpus", "group_name", "pattern_name", text_count, "hit_count", "hit_ratio"
    )


def locate_sensitive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of the source rows that contain highly sensitive values, for remediation."""
    dataset = Dataset(spark, data_dir)
    findings_df = scanning.locate_sensitive_cells(
        dataset.cells(), dataset.table("field_catalog")
    )
    return publish_table(findings_df, dataset.output_dir("findings"))


def hidden_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly sensitive patterns in a field's values that its catalog entry doesn't suggest."""
    dataset = Dataset(spark, data_dir)
    return scanning.find_undeclared_sensitive_formats(
        dataset.cells(), dataset.ruled_records()
    )


def profile_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lengths, uniqueness and pattern ratios over all scanned values of each field."""
    profiles_df = _scanned_profiles(Dataset(spark, data_dir))
    return profiles_df.select("field_id", *profiles.flatten_profile(F.col("profile")))


def profile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature tokens that represent each scanned field's values in the model."""
    profiles_df = _scanned_profiles(Dataset(spark, data_dir))
    return profiles_df.select(
        "field_id", profiles.profile_tokens(F.col("profile")).alias("tokens")
    )


def _scanned_profiles(dataset: Dataset) -> DataFrame:
    return profiling.profile_values(
        profiling.count_values(dataset.table("column_values"))
    )


def profile_inline_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inline sample values of each catalog row."""
    profiles_df = with_sample_profile(Dataset(spark, data_dir).records())
    return profiles_df.select("field_id", *profiles.flatten_profile(F.col("profile")))


def profile_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text and integer column of the warehouse tables."""
    tables = Dataset(spark, data_dir).warehouse()
    unpivoted = unpivot_tables(tables, TEXT_AND_INTEGER_TYPES)
    profiles_df = profiling.profile_values(unpivoted.counted).join(
        unpivoted.fields, "field_id"
    )
    with limit_partition_size(spark, tables):
        profiles_df = materialize(profiles_df)
    return profiles_df.select(
        "table_name", "column_name", *profiles.flatten_profile(F.col("profile"))
    )


def sample_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of three values per scanned field."""
    return sampling.sample_values(Dataset(spark, data_dir).table("column_values"))


def approx_column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scanned field's distinct count using a sketch."""
    return profiling.estimate_uniqueness(
        Dataset(spark, data_dir).table("column_values")
    )


def approx_pattern_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's pattern ratios from a sample of about 1,000 values."""
    return sampling.estimate_pattern_ratios(
        Dataset(spark, data_dir).table("column_values")
    )
