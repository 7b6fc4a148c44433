"""Match risk rules and combine each row's matches into a single outcome.

`rule_hits` holds the indices of a row's matching rules in the rule set, in ascending order, which
is also the order in which they apply. Matching is row-wise and supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.keywords import (
    KeywordSearch,
    delimit_keyword,
    join_delimited_words,
)
from fieldsieve.functions.patterns import pattern_names
from fieldsieve.functions.text import null_to_empty
from fieldsieve.operators.features import metadata_text, with_patterns
from fieldsieve.operators.formats import with_pattern_mask
from fieldsieve.sources.sheets import RuleSet

# Maps each condition kind to its column in the rule sheet.
CONDITION_COLUMNS = {"keyword": "keywords", "regex": "regex_features"}


class _Condition(NamedTuple):
    rule: int
    kind: str
    text: str


def rule_search_text() -> Column:
    """Concatenate a record's metadata and samples into the text searched for rule keywords."""
    return F.concat_ws(" ", metadata_text(), "sample_value", "samples")


def _flatten_conditions(rule_set: RuleSet) -> list[_Condition]:
    return [
        _Condition(rule_index, kind, text)
        for rule_index, rule in enumerate(rule_set.rows)
        for kind, column in CONDITION_COLUMNS.items()
        for text in rule[column]
    ]


def _search(indexed_conditions: Iterable[tuple[int, _Condition]]) -> KeywordSearch:
    """Build a search matching all conditions in a row's text, and format names in its patterns."""
    text_keywords, pattern_keywords = [], []
    for index, condition in indexed_conditions:
        text_keywords.append((condition.text, index))
        if condition.kind == "regex":
            pattern_keywords.append((delimit_keyword(condition.text), index))
    return KeywordSearch(text_keywords, pattern_keywords)


def match_rules(
    rule_set: RuleSet, text: Column | str, patterns_col: str | None = None
) -> Column:
    """Return the indices of rules matched by `text` or by the format names in `patterns_col`."""
    search = _search(
        (condition.rule, condition) for condition in _flatten_conditions(rule_set)
    )
    return (
        search.in_columns(text, join_delimited_words(patterns_col))
        if patterns_col
        else search.in_columns(text)
    )


def with_rule_hits(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Add `rule_hits` to field records, along with `matched_patterns` if it is missing."""
    if "matched_patterns" not in records.columns:
        records = with_patterns(records)
    return records.withColumn(
        "rule_hits", match_rules(rule_set, rule_search_text(), "matched_patterns")
    )


def rule_floor(rules: Column) -> Column:
    """Return the highest valid minimum level among `rules`, or null if there is none."""
    return F.array_max(rules["floor"])


def has_review_tag(rules: Column) -> Column:
    """Check whether any of the `rules` sets a tag that requires manual review."""
    return F.array_contains(rules.has_review_tag, True)


def has_review_rule(rules: Column) -> Column:
    """Check whether any of the `rules` explicitly requires manual review."""
    return F.array_contains(rules.review_required, True)


def with_rule_outcome(matched_df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Combine each row's `rule_hits` into a level floor, categories, tags, legal basis and controls.

    Both categories come from one rule: the first with a level-1 category, otherwise the last.
    """
    return rule_set.with_rules(matched_df).withColumns(_outcome_columns()).drop("rules")


@cache
def _outcome_columns() -> dict[str, Column]:
    rules = F.col("rules")
    level1 = rules.output_category_level1
    level2 = rules.output_category_level2
    first_level1 = F.get(F.array_remove(level1, ""), 0)
    category_index = (
        F.coalesce(F.array_position(level1, first_level1), F.size(rules)) - 1
    )

    def flatten_distinct(name: str) -> Column:
        return F.array_distinct(F.flatten(rules[name]))

    return {
        "rule_floor": rule_floor(rules),
        "matched_rules": rules.rule_id,
        "risk_tags": flatten_distinct("risk_tags"),
        "legal_basis": flatten_distinct("legal_basis"),
        "rule_controls": flatten_distinct("controls"),
        "rule_category_level1": null_to_empty(first_level1),
        "rule_category_level2": null_to_empty(
            F.get(level2, category_index.cast("int"))
        ),
        "tag_review": has_review_tag(rules),
        "rule_review": has_review_rule(rules),
        "rule_sentences": rules.sentence,
    }


def apply_rules(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Compute the rule outcome for each field record without using a model."""
    return with_rule_outcome(with_rule_hits(records, rule_set), rule_set)


def rules_require_review() -> Column:
    """Check whether a rule outcome requires manual review, either through a tag or explicitly."""
    return F.col("tag_review") | F.col("rule_review")


def apply_rules_to_texts(df: DataFrame, text_col: str, rule_set: RuleSet) -> DataFrame:
    """Add `matched_patterns` and the rule outcome for a free-text column."""
    matched_df = (
        with_pattern_mask(df, F.col(text_col))
        .withColumn("matched_patterns", pattern_names())
        .withColumn("rule_hits", match_rules(rule_set, text_col, "matched_patterns"))
    )
    return with_rule_outcome(matched_df.drop("pattern_mask"), rule_set)


def explain_matches(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return one row per field and matching rule, with the conditions that triggered the match."""
    conditions = _flatten_conditions(rule_set)
    search = _search(enumerate(conditions))
    descriptions = pa.array(
        [(rule_index, f"{kind}:{text}") for rule_index, kind, text in conditions],
        pa.struct({"rule": pa.int32(), "wording": pa.string()}),
    )

    @F.arrow_udf("array<struct<rule:int,wording:string>>")
    def match_conditions(*texts: pa.Array) -> pa.Array:
        return search.describe_batch(descriptions, *texts)

    def build_match_struct(rule: Column, hit_index: Column) -> Column:
        rule_conditions = F.filter(
            "met", lambda condition: condition.rule == F.col("rule_hits")[hit_index]
        )
        return named_struct(
            line_no=rule.line_no,
            rule_id=rule.rule_id,
            match_rank=hit_index + 1,
            minimum_level=rule.minimum_level,
            matched_by=rule_conditions.wording,
        )

    condition_hits = match_conditions(
        rule_search_text(), join_delimited_words("matched_patterns")
    ).alias("met")
    hits_df = with_patterns(records).select("field_id", condition_hits)
    matched_df = rule_set.with_rules(
        hits_df.withColumn("rule_hits", F.array_distinct("met.rule"))
    )
    return matched_df.select(
        "field_id", F.inline(F.transform("rules", build_match_struct))
    )
