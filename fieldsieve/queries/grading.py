"""Field grading queries, and the reports and summaries derived from the grades."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.json_text import to_json_with_nulls
from fieldsieve.functions.text import pipe_list
from fieldsieve.operators import audits, documents, grading, summaries
from fieldsieve.operators.analysis import VERDICT_COLUMNS
from fieldsieve.plans import analysis, catalog
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.reports import write_csv, write_json
from fieldsieve.sources.versions import new_version


def label_base_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each annotated field's base level from its label and hints, before applying rules."""
    dataset = Dataset(spark, data_dir)
    input_cols = {
        "label_id": F.col("label"),
        "matched_patterns": pipe_list("pattern_hints"),
    }
    return grading.with_base_level(
        dataset.examples().withColumns(input_cols), dataset.labels()
    ).select(
        "example_id",
        "label",
        "entry.category",
        (F.col("entry.label_id") != F.col("label")).alias("used_fallback"),
        "hint_floor",
        "base_level",
    )


def grade_labeled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each annotated field using its manually assigned label and confidence."""
    return _graded_annotations(Dataset(spark, data_dir)).select(
        "example_id",
        "level",
        "level_name",
        "requires_review",
        "grading_confidence",
        "controls",
        "matched_rules",
        "risk_tags",
    )


def grade_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit explanation for each annotated field's grade."""
    return _graded_annotations(Dataset(spark, data_dir)).select(
        "example_id", "level", "reason"
    )


def _graded_annotations(dataset: Dataset) -> DataFrame:
    records_df = clean_records(dataset.annotations())
    return grading.grade_annotated(records_df, dataset.labels(), dataset.rule_book())


def analyze_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and grade the catalog, write the reports, and return each field's verdict."""
    dataset = Dataset(spark, data_dir)
    report_dir = dataset.output_dir("report")
    report_df = analysis.analyze_catalog(
        spark, dataset.catalog(), dataset.setup(), report_dir
    )
    return report_df.select("field_id", *VERDICT_COLUMNS)


def analyze_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and grade the catalog using only the bundled sheets and examples."""
    dataset = Dataset(spark, data_dir)
    return analysis.analyze_catalog_with_defaults(
        spark, dataset.catalog(), dataset.output_dir("report")
    ).select(
        "field_id",
        "table_name",
        "column_name",
        "matched_patterns",
        "label_id",
        "classification_confidence",
        "level",
        "requires_review",
        "matched_rules",
        "controls",
    )


def analyze_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and analyze each uploaded file, write the reports, and count its fields by level."""
    dataset = Dataset(spark, data_dir)
    files_df = dataset.spread("catalog_files")
    return analysis.analyze_uploads(
        spark, files_df, dataset.setup(), dataset.output_dir("upload-report")
    )


def analyze_scanned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and grade fields from all their scanned values instead of a few samples."""
    dataset = Dataset(spark, data_dir)
    cells_df = dataset.table("column_values")
    report_dir = dataset.output_dir("scan-report")
    return analysis.analyze_scans(
        spark, dataset.catalog(), cells_df, dataset.setup(), report_dir
    )


def analyze_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and grade the columns of the warehouse tables without a field catalog."""
    dataset = Dataset(spark, data_dir)
    report_dir = dataset.output_dir("warehouse-report")
    return analysis.analyze_tables(
        spark, dataset.warehouse(), dataset.setup(), report_dir
    )


def regrade_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analysis, incrementally regrade changed fields, and return the differences."""
    dataset = Dataset(spark, data_dir)
    analyzer = dataset.analyzer()
    analysis_dir = dataset.output_dir("analysis")
    catalog.store_analysis(spark, dataset.catalog(), analyzer, analysis_dir)
    return catalog.regrade(
        spark, dataset.table("field_changes"), analyzer, analysis_dir
    )


def export_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat CSV report and read it back."""
    return _export_report(Dataset(spark, data_dir), documents.flat_report, write_csv)


def export_nested_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested JSON report and read back each field's three sections as JSON strings."""
    report_df = _export_report(
        Dataset(spark, data_dir), documents.nested_report, write_json
    )
    return report_df.withColumns(
        {name: to_json_with_nulls(F.col(name)) for name in report_df.columns[1:]}
    )


def _export_report(
    dataset: Dataset,
    build_report: Callable[[DataFrame], DataFrame],
    write_report: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    with new_version(dataset.spark, dataset.output_dir("report")) as version:
        return write_report(build_report(dataset.analysis()), version.path)


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields at each level and those that require manual review."""
    return summaries.summarize_levels(Dataset(spark, data_dir).analysis())


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that require manual review, with reasons but without sample values."""
    return documents.display_view(
        Dataset(spark, data_dir).analysis().filter("requires_review")
    )


def table_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's highest field sensitivity level and its required controls."""
    return summaries.rollup_by_table(Dataset(spark, data_dir).analysis())


def obligation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliance obligations by control, legal basis and risk tag."""
    return summaries.count_obligations(Dataset(spark, data_dir).analysis())


def audit_levels_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed levels with manually reviewed levels to detect under-grading."""
    dataset = Dataset(spark, data_dir)
    reviewed_df = audits.with_latest_review(
        dataset.catalog(), dataset.table("field_reviews")
    )
    return audits.compare_levels(dataset.analyzer().analyze(clean_records(reviewed_df)))
