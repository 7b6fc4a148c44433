"""Roll-ups of an analysis by level, table, obligation, category and upload.

All aggregates use partial aggregation with bounded state, so they tolerate any skew in the number
of fields per table or level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal
from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.levels import (
    HIGH_LEVELS,
    LEVELS,
    is_below,
    level_name,
    level_rank,
)

# Maps each obligation kind to the array column that holds it.
OBLIGATIONS = {
    "control": "controls",
    "legal_basis": "legal_basis",
    "risk_tag": "risk_tags",
}


def _field_count() -> Column:
    return F.count("*").alias("field_count")


def _high_count() -> Column:
    return F.count_if(F.col("level").isin(HIGH_LEVELS)).alias("high_count")


def _review_count() -> Column:
    return F.count_if("requires_review").alias("review_count")


def _count_at_level(level: str) -> Column:
    return F.count_if(F.col("level") == level).alias(f"{level.lower()}_count")


def summarize_levels(analysis: DataFrame) -> DataFrame:
    """Return field and review counts per level, including empty levels, with grand totals."""
    levels = analysis.sparkSession.range(0, len(LEVELS), numPartitions=1).select(
        array_literal(LEVELS, "string")[F.col("id")].alias("level")
    )
    counts = analysis.groupBy("level").agg(_field_count(), _review_count())
    level, field_count, review_count = map(F.col, counts.columns)
    summary_row = F.struct(
        level, level_name(level).alias("level_name"), field_count, review_count
    )
    totals = {
        "total_fields": F.sum(field_count),
        "total_high": F.sum(F.when(level.isin(HIGH_LEVELS), field_count)),
        "total_review": F.sum(review_count),
    }
    return (
        counts.join(levels, "level", "full")
        .fillna(0)
        .agg(
            F.collect_list(summary_row).alias("lines"),
            named_struct(**totals).alias("totals"),
        )
        .select(F.inline("lines"), "totals.*")
    )


def summarize_uploads(analysis: DataFrame, parsed_uploads: DataFrame) -> DataFrame:
    """Return each upload's status and field counts by level. Files with no records get zeros."""
    counts = analysis.groupBy("file_id").agg(
        _field_count(), *map(_count_at_level, LEVELS), _high_count(), _review_count()
    )
    files = parsed_uploads.select("file_id", "file_name", "status")
    return files.join(counts.hint("merge"), "file_id", "left").fillna(0)


def rollup_by_table(analysis: DataFrame) -> DataFrame:
    """Return each table's highest sensitivity level and all its fields' risk tags and controls."""
    # Pre-aggregate identically graded fields so that only a few arrays per table are exploded.
    grouped = analysis.groupBy("table_name", "level", "risk_tags", "controls").agg(
        _field_count(),
        _high_count(),
        _review_count(),
        F.min("field_id").alias("field_id"),
    )
    exploded = grouped.select(
        "*", F.posexplode_outer(F.arrays_zip("risk_tags", "controls"))
    )
    is_first_item = F.coalesce("pos", F.lit(0)) == 0
    level = F.col("level")
    sensitivity_order = F.struct(level_rank(level), level, F.bitwise_not("field_id"))
    return exploded.groupBy("table_name").agg(
        F.max_by(level, sensitivity_order).alias("table_level"),
        *(
            F.sum(F.when(is_first_item, F.col(name))).alias(name)
            for name in ["field_count", "high_count", "review_count"]
        ),
        F.max_by("field_id", sensitivity_order).alias("top_field_id"),
        F.sort_array(F.collect_set("col.risk_tags")).alias("risk_tags"),
        F.sort_array(F.collect_set("col.controls")).alias("controls"),
    )


def count_obligations(analysis: DataFrame) -> DataFrame:
    """Count the fields and tables for each control, legal basis and risk tag."""

    def build_obligation_structs(kind: str) -> Column:
        items = F.array_distinct(OBLIGATIONS[kind])
        return F.transform(
            items, lambda item: named_struct(kind=F.lit(kind), item=item)
        )

    exploded = analysis.select(
        "*", F.inline(F.concat(*map(build_obligation_structs, OBLIGATIONS)))
    )
    return exploded.groupBy("kind", "item").agg(
        _field_count(),
        F.count_distinct("table_name").alias("table_count"),
        _count_at_level("L4"),
        _review_count(),
    )


def rollup_by_taxonomy(rule_results: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count the fields in each category, and those whose `rule_floor` is below its default level."""
    category_columns = ["category_level1", "category_level2"]
    counts = rule_results.groupBy(
        *(F.col(f"rule_{name}").alias(name) for name in category_columns), "rule_floor"
    ).agg(_field_count())
    field_count = F.coalesce("field_count", F.lit(0))
    is_below_default = is_below(F.col("rule_floor"), F.col("default_level"))
    in_taxonomy = F.col("default_level").isNotNull().alias("in_taxonomy")
    return (
        counts.join(taxonomy, category_columns, "full")
        .groupBy(*category_columns, in_taxonomy, "default_level")
        .agg(
            F.sum(field_count).alias("field_count"),
            F.sum(F.when(is_below_default, field_count).otherwise(0)).alias(
                "below_default_count"
            ),
        )
    )
