"""Tests for versioned publishing and upserts into stored tables."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldsieve.operators.analysis import VERDICT_COLUMNS
from fieldsieve.plans import catalog
from fieldsieve.sources.inputs import read_source
from fieldsieve.sources.keyed_table import KeyedTable
from fieldsieve.sources.versions import current_version, new_version, publish_table
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_by_key,
    collect_rows,
    make_table,
)


def test_publish_replaces_table_only_on_success(spark, tmp_path):
    table_dir = str(tmp_path)
    first_version_df = publish_table(spark.range(3), table_dir)
    publish_table(spark.range(5), table_dir)
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(
            spark.range(9).withColumn("x", F.raise_error("stopped").cast("int")),
            table_dir,
        )
    assert read_source(spark, table_dir).count() == 5
    assert first_version_df.count() == 3


def test_concurrent_write_conflict_fails_second_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), new_version(spark, str(tmp_path)):
        publish_table(spark.range(1), str(tmp_path))
    assert read_source(spark, tmp_path).count() == 1


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"], max_parts=2)
    expected = {}
    for batch in [{1: 5, 2: 5}, {1: 7}, {2: 1, 3: 1}, {}, {1: 6, 3: 2}]:
        table.merge(spark.createDataFrame(list(batch.items()), "key int, time int"))
        expected |= {
            key: max(time, expected.get(key, 0)) for key, time in batch.items()
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        parts = current_version(spark, str(tmp_path)).details["parts"]
        assert max(map(len, parts.values())) <= 2


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    def extract_buckets(paths) -> set[str]:
        return {re.search(r"_bucket=\d+", str(path))[0] for path in paths}

    table = KeyedTable(spark, str(tmp_path), ["id"], ["time"], max_parts=1, buckets=16)
    table.merge(spark.range(1000).withColumn("time", F.lit(1)))
    files_before = set(tmp_path.rglob("*.parquet"))
    batch = spark.range(7, 8).withColumn("time", F.lit(2))
    (affected_bucket,) = extract_buckets(table.current_rows(batch).inputFiles())
    table.merge(batch)
    assert len(extract_buckets(files_before)) == 16
    assert extract_buckets(set(tmp_path.rglob("*.parquet")) - files_before) == {
        affected_bucket
    }
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), 1) | {7: 2}
    superseded = table.superseded_paths()
    assert len(superseded) == 2 and extract_buckets(superseded) == {affected_bucket}


def make_change(
    change_id: int, field_id: int, day: int, column_name: str | None = None
) -> dict:
    return {
        "change_id": change_id,
        "field_id": field_id,
        "changed_at": make_timestamp(day),
        "is_dropped": column_name is None,
        "column_name": column_name,
    }


CATALOG_ROWS = [
    {"table_name": "t", "column_name": "proof_no", "listed_at": make_timestamp(10)}
] * 5
BATCHES = [
    [
        make_change(1, 1, 9, "too_old"),
        make_change(2, 2, 10, "title"),
        make_change(3, 3, 20),
        make_change(4, 4, 11),
    ],
    [
        make_change(5, 3, 15, "before_drop"),
        make_change(6, 4, 12, "mobile"),
        make_change(7, 8, 1, "fine"),
    ],
    [
        make_change(8, 8, 1, "kiosk_key"),
        make_change(8, 8, 1, "kiosk_key"),
        make_change(9, 9, 1),
    ],
]
FINAL_NAMES = {1: "proof_no", 2: "title", 4: "mobile", 5: "proof_no", 8: "kiosk_key"}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_apply_changes_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, order
):
    catalog.store_catalog(
        spark, make_table(spark, "field_catalog", CATALOG_ROWS), str(tmp_path)
    )
    for batch_index in order:
        changes = make_table(spark, "field_changes", BATCHES[batch_index])
        catalog.apply_changes(spark, changes, str(tmp_path))
    fields = collect_by_key(catalog.read_current_fields(spark, str(tmp_path)))
    assert {key: row["column_name"] for key, row in fields.items()} == FINAL_NAMES
    assert (fields[1]["table_name"], fields[2]["table_name"]) == ("t", "")


def test_incremental_regrade_matches_full_analysis(spark, tmp_path, analyzer):
    catalog_df = make_table(spark, "field_catalog", CATALOG_ROWS)
    changes = make_table(spark, "field_changes", list(itertools.chain(*BATCHES)))
    fields_dir = f"{tmp_path}/fields"
    analysis_dir = f"{tmp_path}/analysis"
    catalog.store_analysis(spark, catalog_df, analyzer, analysis_dir)
    grade_changes = collect_by_key(
        catalog.regrade(spark, changes, analyzer, analysis_dir)
    )
    outcomes = {
        key: (row["outcome"], row["is_downgrade"]) for key, row in grade_changes.items()
    }
    assert outcomes == {
        2: ("updated", True),
        3: ("dropped", False),
        4: ("updated", True),
        8: ("added", False),
    }
    assert catalog.regrade(spark, changes, analyzer, analysis_dir).isEmpty()
    assert (
        collect_by_key(catalog.read_grade_history(spark, analysis_dir).drop("version"))
        == grade_changes
    )

    catalog.store_catalog(spark, catalog_df, fields_dir)
    catalog.apply_changes(spark, changes, fields_dir)
    recomputed_df = analyzer.analyze(catalog.read_current_fields(spark, fields_dir))
    stored_df = catalog.read_current_fields(spark, analysis_dir)
    columns = ["field_id", *VERDICT_COLUMNS]
    assert_same_rows(
        collect_rows(stored_df.select(columns)),
        collect_rows(recomputed_df.select(columns)),
    )
