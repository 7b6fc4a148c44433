"""Scan cells and text for sensitive formats. Only counts and bitmasks are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.patterns import (
    PATTERN_NAMES,
    STRONG_PATTERNS,
    pattern_bit,
    pattern_names,
)
from fieldsieve.functions.profiles import DOMINANT_PATTERN_THRESHOLD
from fieldsieve.functions.text import null_to_empty
from fieldsieve.operators.formats import with_pattern_mask
from fieldsieve.operators.profiling import filter_non_empty_cells
from fieldsieve.operators.scale import join_lookup
from fieldsieve.session import materialize


def count_pattern_hits(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    names: Sequence[str] = PATTERN_NAMES,
) -> DataFrame:
    """Compute `hit_count`, `value_count` and `hit_ratio` per group and format, even with no hits."""
    return count_mask_hits(
        with_pattern_mask(df, F.col(text_col), names), group_cols, names
    )


def count_mask_hits(
    df: DataFrame,
    group_cols: Sequence[str],
    names: Sequence[str] = PATTERN_NAMES,
    copies: Column | int = 1,
) -> DataFrame:
    """Like `count_pattern_hits`, but use an existing `pattern_mask` and weight rows by `copies`."""
    counters = [
        named_struct(
            pattern_name=F.lit(name), hit_count=F.sum(pattern_bit(name) * copies)
        )
        for name in names
    ]
    totals_df = df.groupBy(*group_cols).agg(
        F.array(*counters).alias("counters"), F.sum(F.lit(copies)).alias("value_count")
    )
    hits_df = totals_df.select(*group_cols, F.inline_outer("counters"), "value_count")
    return hits_df.withColumn(
        "hit_ratio", F.col("hit_count").cast("double") / F.col("value_count")
    )


def scan_cells(cells: DataFrame, names: Sequence[str] = PATTERN_NAMES) -> DataFrame:
    """Return the formats detected in each field's values, with their hit counts."""
    hits_df = count_pattern_hits(
        filter_non_empty_cells(cells), "cell_text", ["field_id"], names
    )
    return hits_df.filter(F.col("hit_count") > 0)


def locate_sensitive_cells(cells: DataFrame, records: DataFrame) -> DataFrame:
    """Return the locations of cells that matched a strong format in any scan, omitting values."""
    scanned_df = with_pattern_mask(cells, F.col("cell_text"), STRONG_PATTERNS)
    findings = (
        scanned_df.filter(F.col("pattern_mask") != 0)
        .groupBy("field_id", "row_no")
        .agg(
            F.bit_or("pattern_mask").alias("pattern_mask"),
            F.count("*").alias("hit_rows"),
            F.max("scanned_at").alias("last_hit_at"),
        )
    )
    field_names_df = records.select("field_id", "table_name", "column_name")
    return join_lookup(
        materialize(findings), field_names_df, "field_id", "left"
    ).select(
        "field_id",
        "row_no",
        null_to_empty("table_name").alias("table_name"),
        null_to_empty("column_name").alias("column_name"),
        pattern_names().alias("pattern_names"),
        "hit_rows",
        "last_hit_at",
    )


def find_undeclared_sensitive_formats(
    cells: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Find strong formats in a field's values that its catalog entry, if any, does not declare.

    `catalog_df` contains the cataloged fields with their `matched_patterns` and `rule_floor`.
    """
    entries = catalog_df.select("field_id", "matched_patterns", "rule_floor")
    findings = scan_cells(cells, STRONG_PATTERNS).join(
        entries.hint("merge"), "field_id", "left"
    )
    is_listed = F.col("matched_patterns").isNotNull()
    is_declared = is_listed & F.array_contains(
        "matched_patterns", F.col("pattern_name")
    )
    return findings.filter(~is_declared).select(
        "field_id",
        "pattern_name",
        is_listed.alias("is_listed"),
        "hit_count",
        "value_count",
        "hit_ratio",
        (F.col("hit_ratio") >= DOMINANT_PATTERN_THRESHOLD).alias("is_dominant"),
        "rule_floor",
    )
