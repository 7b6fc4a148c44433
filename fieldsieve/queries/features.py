"""Queries for inspecting each stage of feature extraction, from catalog row to model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions import patterns, tokens
from fieldsieve.operators import features, segmentation, tfidf
from fieldsieve.plans.training import build_dictionary
from fieldsieve.queries.dataset import Dataset
from fieldsieve.session import materialize
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.schemas import COMMENT_COLUMNS


def detect_field_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect patterns in field metadata and samples; return their names, evidence and tokens."""
    matched_patterns = F.col("matched_patterns")
    return features.with_patterns(Dataset(spark, data_dir).records()).select(
        "field_id",
        features.metadata_text().alias("metadata_text"),
        matched_patterns,
        patterns.pattern_evidence(matched_patterns).alias("pattern_evidence"),
        patterns.pattern_tokens(matched_patterns).alias("pattern_tokens"),
    )


def identifier_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize table and column names, regardless of naming convention."""
    records = Dataset(spark, data_dir).records()
    name_parts = F.sort_array(
        F.array_distinct(F.transform(features.split_record_names(), F.lower))
    )
    token_cols = _token_lists(records, ["table", "column"])
    return records.select("field_id", *token_cols, name_parts.alias("name_pieces"))


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each field's three comments, tagging each token with its source comment."""
    records = Dataset(spark, data_dir).records()
    return records.select("field_id", *_token_lists(records, COMMENT_COLUMNS))


def learn_comment_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save a dictionary of the Chinese words in the catalog's comments."""
    dataset = Dataset(spark, data_dir)
    return build_dictionary(spark, dataset.catalog(), dataset.output_dir("dictionary"))


def segment_chinese_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `comment_tokens`, but segment Chinese text with a dictionary learned from the catalog."""
    records = Dataset(spark, data_dir).records()
    segmented = segmentation.with_comment_words(
        records, segmentation.learn_dictionary(records)
    )
    return segmented.select("field_id", *_token_lists(segmented, COMMENT_COLUMNS))


def _token_lists(records: DataFrame, sources: list[str]) -> list[Column]:
    words = features.tokenize_records(records)
    return [
        tokens.word_tokens(words[name], name).alias(f"{name}_tokens")
        for name in sources
    ]


def normalize_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared SQL type in the catalog with its type family and usage count."""
    return features.summarize_data_types(
        clean_records(Dataset(spark, data_dir).table("field_catalog"))
    )


def build_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's input text for each field. Sample values are never included."""
    features_df = features.extract_features(Dataset(spark, data_dir).records())
    token_count = features.token_count(features_df).alias("token_count")
    return features_df.select("field_id", "feature_text", token_count)


def field_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable evidence shown alongside each field's label."""
    features_df = features.extract_features(Dataset(spark, data_dir).records())
    return features_df.select(
        "field_id", features.evidence_features().alias("evidence_features")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each unigram and bigram in each field's feature text."""
    return tfidf.count_terms(
        features.extract_features(Dataset(spark, data_dir).records()), ["field_id"]
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each term in the training vocabulary."""
    corpus = _training_texts(Dataset(spark, data_dir))
    return tfidf.inverse_document_frequencies(corpus, corpus.count())


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each training example."""
    corpus = materialize(_training_texts(Dataset(spark, data_dir)))
    return tfidf.compute_tfidf_weights(
        corpus, tfidf.fit_vocabulary(corpus, corpus.count()), ["example_id"]
    )


def _training_texts(dataset: Dataset) -> DataFrame:
    records = clean_records(dataset.examples().filter(F.col("label") != ""))
    return features.extract_features(records).select("example_id", "feature_text")
