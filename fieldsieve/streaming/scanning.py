"""Incrementally update field profiles and daily format counts from a stream of scanned cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.patterns import PATTERN_NAMES, pattern_bit, pattern_names
from fieldsieve.functions.profiles import flatten_profile, profile_of, tally_of_rows
from fieldsieve.operators.formats import with_pattern_mask
from fieldsieve.operators.profiling import filter_non_empty_cells, with_value_features
from fieldsieve.sources.keyed_table import KeyedTable
from fieldsieve.streaming.runtime import start_foreach_batch

SECONDS_PER_DAY = 86_400


def start_profiles(
    cells: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the profile of every field that appears in a micro-batch.

    Two kinds of state keep the cost proportional to the batch size: a running aggregate per field,
    and a hash per distinct value, which keeps `unique_ratio` exact without storing raw values.
    """
    text = F.col("cell_text")
    is_non_empty = F.coalesce(text != "", F.lit(False))
    features = with_value_features(cells, text).withColumn(
        "copies", is_non_empty.cast("long")
    )
    first_occurrences = (
        filter_non_empty_cells(cells)
        .select("field_id", F.unhex(F.sha2(text, 256)).alias("digest"))
        .distinct()
        .select("field_id", F.lit(True).alias("is_new"))
    )
    field_stats = (
        features.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("field_id")
        .agg(tally_of_rows().alias("tally"))
    )
    table = _profiles_table(cells.sparkSession, output_dir)

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        profile = profile_of("tally").alias("profile")
        table.merge(
            batch_df.select("field_id", F.lit(batch_id).alias("batch_id"), profile)
        )

    return start_foreach_batch(field_stats, upsert_profiles, output_dir, interval)


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the profiles maintained by `start_profiles`."""
    profiles = _profiles_table(spark, output_dir).read()
    return profiles.select("field_id", *flatten_profile(F.col("profile")))


def _profiles_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/profiles", ["field_id"], ["batch_id"])


def start_daily_counts(
    cells: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count cells and distinct fields per format and UTC scan day. Late data updates past days.

    As in `start_profiles`, there are two kinds of state: a running aggregate per day and a
    deduplication key per (day, field, format). Late cells therefore cost no more than on-time ones.
    """
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("scanned_at") / SECONDS_PER_DAY)
    )
    cell_patterns = with_pattern_mask(
        filter_non_empty_cells(cells), F.col("cell_text")
    ).select(utc_day.alias("scan_day"), "field_id", "pattern_mask")
    new_format = F.explode(pattern_names()).alias("new_format")
    first_occurrences = cell_patterns.select(
        "scan_day", "field_id", new_format
    ).distinct()
    format_aggs = (
        named_struct(
            pattern_name=F.lit(name),
            hit_count=F.sum(pattern_bit(name)),
            field_count=F.count_if(F.col("new_format") == name),
        )
        for name in PATTERN_NAMES
    )
    daily_counts = (
        cell_patterns.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("scan_day")
        .agg(
            F.array(*format_aggs).alias("formats"),
            F.count("pattern_mask").alias("value_count"),
        )
    )
    table = _daily_table(cells.sparkSession, output_dir)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.select("scan_day", F.inline_outer("formats"), "value_count")
        table.merge(
            counts.filter(F.col("hit_count") > 0).withColumn(
                "batch_id", F.lit(batch_id)
            )
        )

    return start_foreach_batch(daily_counts, upsert_counts, output_dir, interval)


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts maintained by `start_daily_counts`. Formats with no matches are omitted."""
    return _daily_table(spark, output_dir).read().drop("batch_id")


def _daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/daily", ["scan_day", "pattern_name"], ["batch_id"]
    )
