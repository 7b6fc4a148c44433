"""Manually maintained reference sheets: label definitions, risk rules and the category taxonomy.

The sheets are edited by hand, so they need cleaning and do not grow with the data. The `load_*`
functions return cleaned DataFrames. `LabelCatalog` and `RuleSet` wrap a cleaned sheet and enrich
fields with its rows, using a literal in the query plan if it fits the byte limit, otherwise a join.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fieldsieve.functions.arrays import array_literal, elements_at
from fieldsieve.functions.levels import DEFAULT_LEVEL, valid_level
from fieldsieve.functions.text import pipe_list, sheet_flag, trimmed
from fieldsieve.operators.scale import (
    get_broadcast_limit,
    latest_per_key,
    join_lookup,
    add_optimizer_barrier,
    with_global_row_number,
)
from fieldsieve.session import materialize
from fieldsieve.sources.inputs import Source, read_source
from fieldsieve.sources.schemas import require_columns

# Keep plan literals small because they are sent to every task of every stage.
MAX_LITERAL_BYTES = 1 << 20
FALLBACK_LABEL = "unknown"

# Risk tags that always require manual review.
REVIEW_TAGS = ["important_data_candidate", "core_data_candidate"]
# Template for citing a matched rule, formatted with the rule's ID and explanation.
RULE_REASON_TEMPLATE = "命中规则 %s：%s"


def _parse_priority(text: Column) -> Column:
    trimmed_text = trimmed(text)
    priority = F.when(
        trimmed_text.rlike(r"\A[+-]?[0-9]+\z"), trimmed_text.try_cast("int")
    )
    error = F.raise_error(
        F.concat(F.lit("A rule's priority is not an integer: "), trimmed_text)
    )
    return F.when(trimmed_text == "", 0).otherwise(F.coalesce(priority, error))


# Column parsers for each sheet.
_LABEL_PARSERS = {
    "label_id": trimmed,
    "category": trimmed,
    "description": trimmed,
    "default_level": trimmed,
    "is_personal_info": sheet_flag,
    "is_sensitive_personal_info": sheet_flag,
    "important_data_hint": sheet_flag,
    "controls": pipe_list,
    "keywords": pipe_list,
}
_RULE_PARSERS = {
    "rule_id": trimmed,
    "rule_name": trimmed,
    "priority": _parse_priority,
    "keywords": pipe_list,
    "regex_features": pipe_list,
    "output_category_level1": trimmed,
    "output_category_level2": trimmed,
    "minimum_level": trimmed,
    "risk_tags": pipe_list,
    "legal_basis": pipe_list,
    "explanation": trimmed,
    "controls": pipe_list,
    "review_required": sheet_flag,
    "enabled": sheet_flag,
}
_TAXONOMY_PARSERS = {
    "category_level1": trimmed,
    "category_level2": trimmed,
    "default_level": trimmed,
}

# Defaults for columns missing entirely from a rule sheet. Other missing columns default to "".
_RULE_COLUMN_DEFAULTS = {"enabled": "true", "minimum_level": DEFAULT_LEVEL}


def _read_sheet(sheet: DataFrame, parsers: dict, sheet_name: str) -> DataFrame:
    require_columns(sheet, parsers, sheet_name)
    if "line_no" not in sheet.columns:
        indexed_df = sheet.withColumn("_as_read", F.monotonically_increasing_id())
        sheet = with_global_row_number(indexed_df, ["_as_read"], "line_no")
    parsed_columns = (_parse_column(parser, name) for name, parser in parsers.items())
    return sheet.select(F.col("line_no").cast("long"), *parsed_columns)


@cache
def _parse_column(read: Callable[[Column], Column], name: str) -> Column:
    return read(F.col(name).cast("string")).alias(name)


def load_labels(sheet: DataFrame) -> DataFrame:
    """Parse label definitions and deduplicate by `label_id`, keeping the last line."""
    return latest_per_key(
        _read_sheet(sheet, _LABEL_PARSERS, "label sheet"), ["label_id"], ["line_no"]
    )


def load_rules(sheet: DataFrame, include_disabled: bool = False) -> DataFrame:
    """Parse rules and add `rule_rank`, ordered by descending priority and then by line number.

    Disabled rules are filtered out unless `include_disabled` is set, which also keeps `enabled`.
    """
    rules = _typed_rules(sheet, include_disabled)
    ranked = with_global_row_number(rules, [F.desc("priority"), "line_no"], "rule_rank")
    return ranked.select("line_no", F.col("rule_rank").cast("int"), *rules.columns[1:])


def _typed_rules(sheet: DataFrame, include_disabled: bool) -> DataFrame:
    require_columns(sheet, ["rule_id"], "rule sheet")
    missing = [name for name in _RULE_PARSERS if name not in sheet.columns]
    sheet = sheet.withColumns(
        {name: F.lit(_RULE_COLUMN_DEFAULTS.get(name, "")) for name in missing}
    )
    rules = _read_sheet(sheet, _RULE_PARSERS, "rule sheet")
    return rules if include_disabled else rules.filter("enabled").drop("enabled")


def load_taxonomy(sheet: DataFrame) -> DataFrame:
    """Parse default levels and deduplicate by category pair, keeping the last line."""
    taxonomy = _read_sheet(sheet, _TAXONOMY_PARSERS, "taxonomy sheet")
    return latest_per_key(taxonomy, ["category_level1", "category_level2"], ["line_no"])


@dataclass(frozen=True)
class _Sheet:
    """A sheet's DataFrame (`table`) and its collected `rows`, used to build keyword searches."""

    table: DataFrame = field(compare=False)
    rows: list[dict] = field(hash=False)

    @cached_property
    def _entry_type(self) -> StructType:
        """Schema of a lookup entry: every column except the match conditions."""
        return self.table.drop("keywords", "regex_features").schema.toNullable()

    @cached_property
    def _entries(self) -> list[dict]:
        return [
            {name: row[name] for name in self._entry_type.names} for row in self.rows
        ]

    def _literal(self, entries: list[dict]) -> Column:
        return array_literal(entries, self._entry_type.simpleString())

    def _fits_plan_of(self, df: DataFrame) -> bool:
        """Return whether to inline the sheet as a literal in the query plan of `df`.

        Always true for streams, because the join path has to measure the size of its inputs.
        """
        size_bytes = len(json.dumps(self._entries, ensure_ascii=False).encode())
        max_bytes = min(MAX_LITERAL_BYTES, get_broadcast_limit(df.sparkSession))
        return df.isStreaming or size_bytes <= max_bytes

    @cached_property
    def _stored_entries(self) -> DataFrame:
        entries = pa.array(self._entries, to_arrow_type(self._entry_type))
        indexed_entries = pa.table(
            {"position": pa.array(range(len(entries)), pa.int32()), "entry": entries}
        )
        return materialize(self.table.sparkSession.createDataFrame(indexed_entries))


class LabelCatalog(_Sheet):
    """Lookup table of fine-grained label definitions."""

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> LabelCatalog:
        table = load_labels(read_source(spark, source))
        return cls(
            table,
            sorted(table.toArrow().to_pylist(), key=lambda label: label["label_id"]),
        )

    def with_definition(
        self, df: DataFrame, label_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the definition of the label in `label_col`, or null if none."""
        if self._fits_plan_of(df):
            label_ids = array_literal([row["label_id"] for row in self.rows], "string")
            definitions_by_label = F.map_from_arrays(
                label_ids, self._literal(self._entries)
            )
            return df.withColumn(output_col, definitions_by_label[F.col(label_col)])
        definitions = self._stored_entries.select("entry.label_id", "entry").toDF(
            label_col, output_col
        )
        return join_lookup(materialize(df), definitions, label_col, "left").select(
            *df.columns, output_col
        )

    def with_entry(self, df: DataFrame, label_col: str, output_col: str) -> DataFrame:
        """Like `with_definition`, but default to `FALLBACK_LABEL`. Fail if neither is defined."""
        fallback = [
            entry for entry in self._entries if entry["label_id"] == FALLBACK_LABEL
        ]
        message = F.concat(
            F.lit(f"The label sheet defines neither {FALLBACK_LABEL} nor "), label_col
        )
        entry = F.coalesce(
            output_col, F.get(self._literal(fallback), 0), F.raise_error(message)
        )
        return self.with_definition(df, label_col, output_col).withColumn(
            output_col, entry
        )


class RuleSet(_Sheet):
    """Risk rules in evaluation order. Other modules refer to a rule by its position.

    Values that depend only on the rule are precomputed: `floor` (its validated minimum level),
    `has_review_tag`, and `sentence` (the text that cites it in explanations).
    """

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source | None, include_disabled: bool = False
    ) -> RuleSet:
        """Read a rule sheet. If `source` is None, the set is empty and grading uses labels only."""
        if source is None:
            source = spark.range(0).select(
                F.col("id").alias("line_no"), F.lit("").alias("rule_id")
            )
        table = _typed_rules(read_source(spark, source), include_disabled).withColumns(
            {
                "floor": valid_level(F.col("minimum_level")),
                "has_review_tag": F.arrays_overlap(
                    "risk_tags", array_literal(REVIEW_TAGS, "string")
                ),
                "sentence": F.format_string(
                    RULE_REASON_TEMPLATE, "rule_id", "explanation"
                ),
            }
        )
        rules = table.toArrow().to_pylist()
        return cls(
            table, sorted(rules, key=lambda rule: (-rule["priority"], rule["line_no"]))
        )

    def with_rules(self, df: DataFrame) -> DataFrame:
        """Add a `rules` column by looking up the ascending rule positions in `rule_hits`."""
        if self._fits_plan_of(df):
            matched = elements_at(self._literal(self._entries), "rule_hits")
            return add_optimizer_barrier(
                add_optimizer_barrier(df, "rule_hits").withColumn("rules", matched),
                "rules",
            )

        # Many fields match the same rules, so look up each distinct list of hits only once.
        keyed_df = materialize(
            df.withColumn("_hits", F.col("rule_hits").cast("string"))
        )
        hit_lists = keyed_df.select("_hits", "rule_hits").distinct()
        positions = materialize(
            hit_lists.select("_hits", F.explode("rule_hits").alias("position"))
        )
        sorted_rules = F.sort_array(F.collect_list(F.struct("position", "entry")))[
            "entry"
        ]
        grouped = join_lookup(positions, self._stored_entries, "position").groupBy(
            "_hits"
        )
        joined_df = join_lookup(
            keyed_df,
            materialize(grouped.agg(sorted_rules.alias("rules"))),
            "_hits",
            "left",
        )
        return joined_df.withColumn("rules", F.coalesce("rules", F.array())).drop(
            "_hits"
        )
