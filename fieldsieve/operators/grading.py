"""Derive a field's security level, controls and explanation from its label and rule matches."""

from __future__ import annotations

from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal, ordered_union, non_empty_array_of
from fieldsieve.functions.levels import DEFAULT_LEVEL, level_name, apply_level_floors
from fieldsieve.functions.text import pipe_list, trimmed
from fieldsieve.operators.features import with_patterns
from fieldsieve.operators.rules import with_rule_hits, with_rule_outcome
from fieldsieve.sources.sheets import FALLBACK_LABEL, LabelCatalog, RuleSet

# Grades with confidence below REVIEW_THRESHOLD require manual review. Any grade that requires
# review has its confidence capped at CONFIDENCE_CAP.
REVIEW_THRESHOLD = 0.55
CONFIDENCE_CAP = 0.5

# Patterns that force L4. Never auto-detected; only supplied by callers who have inspected the data.
HIGH_RISK_HINTS = ["looks_like_secret", "looks_like_id_number"]

# Explanation sentences in output order. Rule citations are inserted before `review_tag`.
REASON_TEMPLATES = {
    "category": "字段被识别为“%s”。",
    "sensitive_personal_info": "该类别通常属于敏感个人信息，泄露后可能造成较高个人权益风险。",
    "personal_info": "该类别通常属于个人信息，需要采取访问控制和脱敏等保护措施。",
    "important_data": "该类别可能涉及企业经营敏感信息或重要数据线索，建议结合业务范围复核。",
    "severe_hint": "字段命中了高敏感模式特征。",
    "review_tag": "命中重要数据或核心数据候选标记，需要人工复核。",
    "review": "模型置信度偏低或类别不明确，需要人工复核。",
}


def with_base_level(df: DataFrame, labels: LabelCatalog) -> DataFrame:
    """Add the catalog `entry` for `label_id`, `hint_floor`, and the resulting `base_level`.

    `hint_floor` is true when `matched_patterns` contains a high-risk hint.
    """
    has_high_risk_hint = F.arrays_overlap(
        "matched_patterns", array_literal(HIGH_RISK_HINTS, "string")
    )
    enriched_df = labels.with_entry(df, "label_id", "entry").withColumn(
        "hint_floor", has_high_risk_hint
    )
    return enriched_df.withColumn("base_level", _base_level())


@cache
def _base_level() -> Column:
    entry = F.col("entry")
    return apply_level_floors(
        F.when(entry.default_level == "", DEFAULT_LEVEL).otherwise(entry.default_level),
        F.when(entry.is_sensitive_personal_info | F.col("hint_floor"), "L4"),
        F.when(entry.is_personal_info | entry.important_data_hint, "L3"),
    )


def grade(
    classified_df: DataFrame,
    labels: LabelCatalog,
    rule_set: RuleSet,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Grade classified rows that have `matched_patterns` and `rule_hits`.

    Adds the rule outcome columns plus `level`, `level_name`, `review_causes`, `requires_review`,
    `grading_confidence`, `controls`, `reason` and `grading_source`. Each source can only raise the
    level, so a misclassification never lowers it below a rule's minimum.
    """
    base_df = with_base_level(with_rule_outcome(classified_df, rule_set), labels)
    graded_df = base_df.withColumns(_decision_columns(review_threshold))
    return graded_df.withColumns(_grade_detail_columns()).drop(
        "entry", "rule_sentences"
    )


@lru_cache
def _decision_columns(review_threshold: float) -> dict[str, Column]:
    return {
        "level": apply_level_floors(F.col("base_level"), F.col("rule_floor")),
        "review_causes": non_empty_array_of(
            F.when(
                F.col("classification_confidence") < review_threshold, "low_confidence"
            ),
            F.when(F.col("label_id") == FALLBACK_LABEL, "unknown_label"),
            F.when(F.col("tag_review"), "candidate_tag"),
            F.when(F.col("rule_review"), "rule_demands"),
        ),
    }


@cache
def _grade_detail_columns() -> dict[str, Column]:
    requires_review = F.size("review_causes") > 0
    capped_confidence = F.least(
        "classification_confidence", F.when(requires_review, CONFIDENCE_CAP)
    )
    label_controls = F.col("entry.controls")
    all_controls = ordered_union(label_controls, F.col("rule_controls"))
    return {
        "level_name": level_name(F.col("level")),
        "requires_review": requires_review,
        "grading_confidence": F.bround(capped_confidence, 4),
        "controls": F.when(F.size("rule_hits") > 0, all_controls).otherwise(
            label_controls
        ),
        "reason": _build_reason(requires_review),
        "grading_source": F.lit("rule"),
    }


def _build_reason(requires_review: Column) -> Column:
    entry = F.col("entry")
    return F.concat_ws(
        "",
        F.replace(F.lit(REASON_TEMPLATES["category"]), F.lit("%s"), entry.category),
        F.when(
            entry.is_sensitive_personal_info,
            REASON_TEMPLATES["sensitive_personal_info"],
        ).when(entry.is_personal_info, REASON_TEMPLATES["personal_info"]),
        F.when(entry.important_data_hint, REASON_TEMPLATES["important_data"]),
        F.when(F.col("hint_floor"), REASON_TEMPLATES["severe_hint"]),
        "rule_sentences",
        F.when(F.col("tag_review"), REASON_TEMPLATES["review_tag"]),
        F.when(requires_review, REASON_TEMPLATES["review"]),
    )


def grade_annotated(
    records: DataFrame, labels: LabelCatalog, rule_set: RuleSet
) -> DataFrame:
    """Grade records using their existing `label_id`, `label_confidence` and `pattern_hints`."""
    confidence = F.nanvl(F.coalesce("label_confidence", F.lit(0.0)), F.lit(0.0))
    classified_df = with_patterns(records).withColumns(
        {
            "label_id": trimmed("label_id"),
            "classification_confidence": confidence,
            "matched_patterns": F.concat(
                "matched_patterns", pipe_list("pattern_hints")
            ),
        }
    )
    return grade(with_rule_hits(classified_df, rule_set), labels, rule_set)
