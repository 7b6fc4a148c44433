"""Queries that apply and evaluate the risk rules without using a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.operators import audits, rules, summaries
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.sheets import load_taxonomy


def match_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field-rule match and the conditions that triggered it."""
    dataset = Dataset(spark, data_dir)
    return rules.explain_matches(dataset.records(), dataset.rule_book())


def fold_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's rule-based minimum level, categories, tags, legal basis and controls."""
    rule_results_df = Dataset(spark, data_dir).ruled_records()
    return rule_results_df.select(
        "field_id",
        "rule_floor",
        "matched_rules",
        "risk_tags",
        "legal_basis",
        "rule_controls",
        "rule_category_level1",
        "rule_category_level2",
        "tag_review",
        "rule_review",
    )


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based minimum level for each free-text document."""
    dataset = Dataset(spark, data_dir)
    rule_results_df = rules.apply_rules_to_texts(
        dataset.spread("documents"), "text", dataset.rule_book()
    )
    return rule_results_df.select(
        "doc_id",
        "matched_patterns",
        "rule_floor",
        "matched_rules",
        "risk_tags",
        rules.rules_require_review().alias("requires_review"),
    )


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields in each taxonomy category and those that rules grade below its default."""
    dataset = Dataset(spark, data_dir)
    taxonomy = load_taxonomy(dataset.table("risk_taxonomy"))
    return summaries.rollup_by_taxonomy(dataset.ruled_records(), taxonomy)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each rule matches and sets the result, to find unused or redundant ones."""
    dataset = Dataset(spark, data_dir)
    return audits.rule_coverage(dataset.records(), dataset.rule_book())


def keyword_overmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule keywords that over-grade by matching inside longer words or only in samples."""
    dataset = Dataset(spark, data_dir)
    return audits.keyword_overmatch(dataset.records(), dataset.rule_book())


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields whose minimum level or review flag would change if all rules were enabled."""
    dataset = Dataset(spark, data_dir)
    return audits.disabled_rule_impact(
        dataset.records(), dataset.rule_book(include_disabled=True)
    )


def audit_rules_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the matches expected by manual reviews."""
    dataset = Dataset(spark, data_dir)
    reviewed_df = audits.with_latest_review(
        dataset.catalog(), dataset.table("field_reviews")
    )
    return audits.compare_rules(clean_records(reviewed_df), dataset.rule_book())
