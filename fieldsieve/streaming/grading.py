"""Streaming jobs that grade fields from catalog entries, change events and advisor replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsieve.operators import advice
from fieldsieve.operators.analysis import VERDICT_COLUMNS, Analyzer
from fieldsieve.operators.rules import apply_rules, rules_require_review
from fieldsieve.operators.scale import join_lookup
from fieldsieve.session import cached, new_scratch_dir
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.keyed_table import KeyedTable
from fieldsieve.sources.sheets import RuleSet
from fieldsieve.streaming.runtime import (
    append_batch,
    start_parquet_sink,
    start_foreach_batch,
)


def start_analysis(
    fields: DataFrame, analyzer: Analyzer, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Classify and grade incoming fields, appending results to the table `read_analysis` reads."""

    def analyze_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = analyzer.analyze(clean_records(batch_df)).select(
            "field_id", *VERDICT_COLUMNS
        )
        append_batch(results, f"{output_dir}/analysis", batch_id)

    return start_foreach_batch(fields, analyze_batch, output_dir, interval)


def read_analysis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the results written by `start_analysis`."""
    return spark.read.parquet(f"{output_dir}/analysis")


def start_alerts(
    changes: DataFrame, rule_set: RuleSet, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Emit one alert per change that matches an L4 rule or requires review.

    Deduplication runs after the rule filter, so the state store holds only the IDs of alerts.
    """
    evaluated_df = apply_rules(
        clean_records(changes.filter(~F.col("is_dropped"))), rule_set
    )
    results = evaluated_df.select(
        "change_id",
        "field_id",
        "changed_at",
        "rule_floor",
        rules_require_review().alias("requires_review"),
        "matched_rules",
    )
    alerts = results.filter((F.col("rule_floor") == "L4") | F.col("requires_review"))
    deduplicated_alerts = alerts.dropDuplicates(["change_id"])
    return start_parquet_sink(
        deduplicated_alerts, f"{output_dir}/alerts", output_dir, interval
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by `start_alerts`."""
    return spark.read.parquet(f"{output_dir}/alerts")


def start_advice(
    replies: DataFrame,
    catalog: DataFrame,
    rule_set: RuleSet,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each catalog field's latest advised level, with its rule floor as a lower bound.

    Replies that cannot be parsed or reference a field missing from the catalog are appended to
    `quarantine`. The catalog is read once at startup; each batch reads only the floors it needs.
    """
    spark = replies.sparkSession
    grades = _grades_table(spark, output_dir)
    grade_columns = [
        "advised_level",
        "rule_floor",
        "level",
        "downgraded",
        "requires_review",
    ]
    floors_table = KeyedTable(
        spark, new_scratch_dir(spark, "floors"), ["field_id"], ["is_listed"]
    )
    floors_table.merge(
        apply_rules(clean_records(catalog), rule_set).select(
            "field_id",
            "rule_floor",
            "tag_review",
            "rule_review",
            F.lit(True).alias("is_listed"),
        )
    )

    def upsert_grades(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(advice.parse_deliveries(batch_df)) as parsed_df,
            cached(floors_table.current_rows(parsed_df)) as floors,
        ):
            joined_df = join_lookup(
                parsed_df, floors.select("field_id", "is_listed"), "field_id", "left"
            )
            cause = F.when(F.col("status") != "ok", F.col("status")).when(
                F.col("is_listed").isNull(), "unlisted_field"
            )
            rejected_df = joined_df.select(
                *batch_df.columns, cause.alias("cause")
            ).dropna(subset="cause")
            append_batch(
                rejected_df.dropDuplicates(["reply_id"]),
                f"{output_dir}/quarantine",
                batch_id,
            )

            advice_df = advice.latest_advice(parsed_df).join(
                floors.hint("merge"), "field_id"
            )
            graded_df = advice.hold_to_rule_floor(advice_df)
            grades.merge(
                graded_df.select("field_id", *advice.REPLY_ORDER, *grade_columns)
            )

    return start_foreach_batch(replies, upsert_grades, output_dir, interval)


def read_advised_grades(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current grade of each field for which `start_advice` processed a valid reply."""
    return _grades_table(spark, output_dir).read()


def _grades_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/grades", ["field_id"], advice.REPLY_ORDER)
