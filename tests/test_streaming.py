"""Test that streaming results match batch results after incremental input, restart and replay."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldsieve.queries.dataset import Dataset
from fieldsieve.queries.sql import load_query_sql
from fieldsieve.streaming import grading, scanning
from fieldsieve.streaming.runtime import STATE_SETTINGS, read_parquet_stream
from tests.support import assert_same_rows, connect_duckdb, collect_rows, fetch_sql_rows


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


def run_stream_with_restart(
    data: Dataset, table_name: str, base_dir: Path, start_query, redeliver: bool = False
) -> str:
    """Stream the table in random order across two runs, simulating a crash between them."""
    table = pq.read_table(data.path(table_name))
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    batches = [table.take(shuffled_indices[n::3]) for n in range(3)]
    batches.append(batches[0] if redeliver else table.slice(0, 0))
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "output"
    input_dir.mkdir()

    def process_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(batches[batch_id], input_dir / f"{batch_id}.parquet")
        start_query(
            read_parquet_stream(data.spark, str(input_dir), table_name, 1),
            str(output_dir),
        ).awaitTermination()

    process_batches(0, 1)
    # Simulate a crash after the second micro-batch is written but before its checkpoint commit.
    for name in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()
    process_batches(2, 3)
    return str(output_dir)


def assert_matches_expected(data: Dataset, query_name: str, result_df) -> None:
    expected = fetch_sql_rows(connect_duckdb(data.folder), load_query_sql(query_name))
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_fields_are_analyzed_exactly_once(spark, data, tmp_path):
    analyzer = data.analyzer()
    output = run_stream_with_restart(
        data,
        "field_catalog",
        tmp_path,
        lambda df, output_dir: grading.start_analysis(df, analyzer, output_dir),
    )
    assert_matches_expected(
        data, "stream_analyze_fields", grading.read_analysis(spark, output)
    )


def test_redelivered_changes_do_not_duplicate_alerts(spark, data, tmp_path):
    def start_query(changes_df, output_dir):
        return grading.start_alerts(changes_df, data.rule_book(), output_dir)

    output = run_stream_with_restart(
        data, "field_changes", tmp_path, start_query, redeliver=True
    )
    assert_matches_expected(
        data, "stream_high_risk_alerts", grading.read_alerts(spark, output)
    )


def test_profile_distinct_counts_deduplicate_across_batches(spark, data, tmp_path):
    output = run_stream_with_restart(
        data, "column_values", tmp_path, scanning.start_profiles
    )
    assert_matches_expected(
        data, "stream_column_profiles", scanning.read_profiles(spark, output)
    )
    assert (
        "RocksDBStateStoreProvider" in Path(output, "checkpoint/offsets/3").read_text()
    )
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_late_values_update_counts_for_their_event_date(spark, data, tmp_path):
    output = run_stream_with_restart(
        data, "column_values", tmp_path, scanning.start_daily_counts
    )
    assert_matches_expected(
        data, "stream_daily_pattern_counts", scanning.read_daily_counts(spark, output)
    )
