"""Audits of manually maintained inputs: training labels, rules and rule keywords."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.keywords import KeywordSearch
from fieldsieve.functions.levels import is_below, valid_level
from fieldsieve.functions.numbers import safe_ratio
from fieldsieve.functions.text import field_flag, pipe_list, trimmed
from fieldsieve.operators import rules
from fieldsieve.operators.features import metadata_text
from fieldsieve.operators.scale import latest_per_key
from fieldsieve.sources.sheets import LabelCatalog, RuleSet


def audit_labels(examples: DataFrame, labels: LabelCatalog) -> DataFrame:
    """Return the example count, usability flags and conflict count for each training `label`.

    An example is a conflict if the same names and comment also occur under another label.
    """
    key_columns = ["table_name", "column_name", "column_comment"]
    label, count = F.col("label"), F.col("count")
    is_usable = label != ""
    # Pre-aggregation limits each window partition to one row per label, regardless of duplicates.
    other_label_count = F.count_if(is_usable).over(
        Window.partitionBy(*key_columns)
    ) - is_usable.cast("int")
    annotations = (
        examples.groupBy(*key_columns, label)
        .count()
        .withColumn("rivals", other_label_count)
    )
    counts = annotations.groupBy(label).agg(
        F.sum(count).alias("example_count"),
        is_usable.alias("is_usable"),
        (is_usable & (F.sum(count) >= 2)).alias("can_stratify"),
        F.sum(F.when(F.col("rivals") > 0, count).otherwise(0)).alias("conflict_count"),
    )
    return labels.with_definition(counts, "label", "definition").select(
        *counts.columns[:-1],
        F.isnotnull("definition").alias("in_catalog"),
        "conflict_count",
    )


def with_latest_review(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each record to its latest review, dropping unreviewed records."""
    latest_reviews = latest_per_key(reviews, ["field_id"], ["reviewed_at", "review_id"])
    return records.join(latest_reviews.hint("merge"), "field_id")


def compare_levels(reviewed_analysis: DataFrame) -> DataFrame:
    """Count reviewed fields and missed review flags by suggested and computed level."""
    suggested = valid_level(F.upper(trimmed("suggested_level")))
    is_missed_review = field_flag("need_manual_review") & ~F.col("requires_review")
    counts = reviewed_analysis.groupBy(suggested.alias("suggested"), "level").agg(
        F.count("*").alias("field_count"),
        F.count_if(is_missed_review).alias("missed_review_count"),
    )
    suggested = F.col("suggested")
    computed = F.col("level")
    verdict = (
        F.when(suggested.isNull(), "unrated")
        .when(is_below(computed, suggested), "under")
        .when(is_below(suggested, computed), "over")
        .otherwise("agree")
    )
    return counts.select(
        F.coalesce(suggested, F.lit("invalid")).alias("suggested_level"),
        computed.alias("computed_level"),
        verdict.alias("verdict"),
        "field_count",
        "missed_review_count",
    )


def compare_rules(reviewed: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Compute precision and recall for each rule ID against the `rule_ids` cited in reviews."""
    with_citations = rules.apply_rules(reviewed, rule_set).withColumn(
        "cited", pipe_list("rule_ids")
    )
    exploded = with_citations.withColumn(
        "rule_id", F.explode(F.array_union("cited", "matched_rules"))
    )
    is_cited = F.array_contains("cited", F.col("rule_id"))
    is_matched = F.array_contains("matched_rules", F.col("rule_id"))
    counts = exploded.groupBy("rule_id").agg(
        F.count_if(is_cited).alias("cited_count"),
        F.count_if(is_matched).alias("matched_count"),
        F.count_if(is_cited & is_matched).alias("agreed_count"),
    )
    enabled_rules = rule_set.table.select(
        "rule_id", F.lit(True).alias("is_enabled")
    ).distinct()
    metrics = {
        "precision": safe_ratio("agreed_count", "matched_count"),
        "recall": safe_ratio("agreed_count", "cited_count"),
    }
    return (
        enabled_rules.join(counts, "rule_id", "full")
        .fillna(0)
        .fillna(False)
        .withColumns(metrics)
    )


def rule_coverage(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count how often each rule matches, is the first or only match, and alone sets the floor."""
    field_rules = F.col("rules")
    matched = rule_set.with_rules(
        rules.with_rule_hits(records, rule_set).select("table_name", "rule_hits")
    )
    floor = rules.rule_floor(field_rules)
    has_single_floor_rule = (
        F.size(F.filter(field_rules["floor"], lambda level: level == floor)) == 1
    )

    def build_match_flags(rule: Column, index: Column) -> Column:
        return named_struct(
            line_no=rule.line_no,
            is_first=index == 0,
            is_only=F.size(field_rules) == 1,
            decides=(rule["floor"] == floor) & has_single_floor_rule,
        )

    counts = (
        matched.select(
            "table_name", F.inline(F.transform(field_rules, build_match_flags))
        )
        .groupBy("line_no")
        .agg(
            F.count("*").alias("field_count"),
            F.count_distinct("table_name").alias("table_count"),
            F.count_if("is_first").alias("first_count"),
            F.count_if("is_only").alias("only_count"),
            F.count_if("decides").alias("deciding_count"),
        )
    )
    return (
        rule_set.table.select("line_no", "rule_id")
        .join(counts, "line_no", "left")
        .fillna(0)
    )


def keyword_overmatch(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count each rule keyword's total hits, substring-only hits and sample-only hits."""
    keywords = sorted(
        {keyword.lower() for rule in rule_set.rows for keyword in rule["keywords"]}
    )
    search = KeywordSearch([(keyword, index) for index, keyword in enumerate(keywords)])
    keyword_entries = pa.array(
        [(keyword, _whole_word_regex(keyword)) for keyword in keywords],
        pa.struct({"keyword": pa.string(), "alone": pa.string()}),
    )

    @F.arrow_udf("array<struct<keyword:string,alone:string>>")
    def find_keywords(texts: pa.Array) -> pa.Array:
        return search.describe_batch(keyword_entries, texts)

    texts = records.select(
        rules.rule_search_text().alias("haystack"), metadata_text().alias("metadata")
    )
    hits = texts.select("*", F.inline(find_keywords("haystack")))
    keyword = F.col("keyword")
    word_regex = F.col("alone")
    counts = hits.groupBy(keyword).agg(
        F.count("*").alias("hit_count"),
        F.count_if(~F.rlike(F.lower("haystack"), word_regex)).alias("embedded_count"),
        F.count_if(~F.lower("metadata").contains(keyword)).alias("sample_only_count"),
    )
    exploded_keywords = F.explode(F.array_distinct(F.transform("keywords", F.lower)))
    rule_keywords = rule_set.table.select(
        "line_no", exploded_keywords.alias("keyword"), "rule_id"
    )
    totals = rule_keywords.join(counts, "keyword", "left").fillna(0)
    return totals.select(*rule_keywords.columns, *counts.columns[1:])


def _whole_word_regex(keyword: str) -> str | None:
    """Return a whole-word regex, or None for non-ASCII keywords since Chinese has no spaces."""
    return f"(?<![a-z]){re.escape(keyword)}(?![a-z])" if keyword.isascii() else None


def disabled_rule_impact(records: DataFrame, full_rule_set: RuleSet) -> DataFrame:
    """Return the fields whose floor or review flag would change if disabled rules were enabled."""
    hits = rules.with_rule_hits(records, full_rule_set).select("field_id", "rule_hits")
    enabled_rules = F.filter("rules", lambda rule: rule.enabled)
    old_rules = F.col("enabled_rules")
    new_rules = F.col("rules")

    def needs_review(field_rules: Column) -> Column:
        return rules.has_review_tag(field_rules) | rules.has_review_rule(field_rules)

    matched = full_rule_set.with_rules(hits).withColumn("enabled_rules", enabled_rules)
    compared = matched.select(
        "field_id",
        rules.rule_floor(old_rules).alias("old_floor"),
        rules.rule_floor(new_rules).alias("new_floor"),
        needs_review(old_rules).alias("old_review"),
        needs_review(new_rules).alias("new_review"),
        F.filter(new_rules, lambda rule: ~rule.enabled).rule_id.alias("added_rules"),
    )
    same_floor = compared.old_floor.eqNullSafe(compared.new_floor)
    return compared.filter(~same_floor | (compared.old_review != compared.new_review))
