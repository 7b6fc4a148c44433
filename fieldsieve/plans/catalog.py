"""Build a field catalogue, and incrementally update it and its analysis as fields change.

Stored tables keep a tombstone for every dropped field, so that older, late-arriving changes cannot
restore it. `read_current_fields` filters out the tombstones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators import changes as versions
from fieldsieve.operators.analysis import VERDICT_COLUMNS, Analyzer
from fieldsieve.operators.changes import VERSION_COLUMNS, VERSION_ORDER
from fieldsieve.operators.warehouse import limit_partition_size, extract_field_catalog
from fieldsieve.session import materialize
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.inputs import Source, read_source
from fieldsieve.sources.keyed_table import KeyedTable
from fieldsieve.sources.schemas import RECORD_COLUMNS
from fieldsieve.sources.versions import publish_table


def build_catalog(
    spark: SparkSession,
    tables: Mapping[str, Source],
    catalog_dir: str,
    sample_size: int = 3,
) -> DataFrame:
    """Publish a catalogue of the given tables' columns, for use as input to the analysis jobs."""
    table_dfs = {name: read_source(spark, table) for name, table in tables.items()}
    with limit_partition_size(spark, table_dfs):
        return publish_table(extract_field_catalog(table_dfs, sample_size), catalog_dir)


def _field_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["field_id"], VERSION_ORDER)


def read_current_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of a stored catalogue or analysis, excluding dropped fields."""
    return (
        _field_table(spark, folder)
        .read()
        .filter(~F.col("is_dropped"))
        .drop("is_dropped")
    )


def store_catalog(spark: SparkSession, catalog: Source, catalog_dir: str) -> None:
    """Upsert catalogue rows as the versions of their fields as of `listed_at`."""
    _merge_records(
        versions.to_initial_versions(read_source(spark, catalog)), catalog_dir
    )


def apply_changes(spark: SparkSession, changes: Source, catalog_dir: str) -> None:
    """Merge a change batch into a stored catalogue. Batches may be replayed or out of order."""
    _merge_records(
        versions.get_latest_changes(read_source(spark, changes)), catalog_dir
    )


def _merge_records(rows: DataFrame, catalog_dir: str) -> None:
    records = clean_records(rows).select(*VERSION_COLUMNS, *RECORD_COLUMNS)
    _field_table(rows.sparkSession, catalog_dir).merge(records)


def store_analysis(
    spark: SparkSession, catalog: Source, analyzer: Analyzer, analysis_dir: str
) -> None:
    """Analyse a full catalogue and store the verdicts for `regrade` to update incrementally."""
    records = clean_records(versions.to_initial_versions(read_source(spark, catalog)))
    _field_table(spark, analysis_dir).merge(analyzer.verdicts(records, VERSION_COLUMNS))


def regrade(
    spark: SparkSession, changes: Source, analyzer: Analyzer, analysis_dir: str
) -> DataFrame:
    """Regrade and upsert only fields with a newer version in `changes`; return the grade changes.

    Grade changes are committed together with the grades, so `read_grade_history` includes them
    even if this call fails after the commit.
    """
    analysis_table = _field_table(spark, analysis_dir)
    latest_changes = materialize(
        versions.get_latest_changes(read_source(spark, changes))
    )
    previous_grades = analysis_table.current_rows(latest_changes, ["label_id", "level"])
    updates = materialize(
        versions.filter_newer_versions(latest_changes, previous_grades)
    )
    is_dropped = F.col("is_dropped")
    passthrough_columns = [*VERSION_COLUMNS, "old_label_id", "old_level"]
    verdicts = analyzer.verdicts(
        clean_records(updates.filter(~is_dropped)), passthrough_columns
    )
    tombstones = updates.filter(is_dropped).select(*passthrough_columns)
    regraded = materialize(verdicts.unionByName(tombstones, allowMissingColumns=True))
    grade_changes = versions.compute_grade_changes(regraded)
    analysis_table.merge(
        regraded.select(*VERSION_COLUMNS, *VERDICT_COLUMNS), journal=grade_changes
    )
    return grade_changes


def read_grade_history(spark: SparkSession, analysis_dir: str) -> DataFrame:
    """Read the grade changes from every `regrade` run, with the `version` that committed them."""
    return _field_table(spark, analysis_dir).read_journal()
