"""The main jobs: classify and grade fields from any supported source and publish the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve import defaults
from fieldsieve.operators import advice, documents
from fieldsieve.operators.analysis import Analyzer
from fieldsieve.operators.grading import REVIEW_THRESHOLD
from fieldsieve.operators.profiling import count_values, filter_non_empty_cells
from fieldsieve.operators.summaries import summarize_uploads
from fieldsieve.operators.warehouse import (
    TEXT_AND_INTEGER_TYPES,
    limit_partition_size,
    unpivot_tables,
)
from fieldsieve.plans.advising import LiveAdvisor
from fieldsieve.plans.training import ensure_model
from fieldsieve.session import store, write_compressed
from fieldsieve.sources import uploads
from fieldsieve.sources.fields import clean_records, read_fields
from fieldsieve.sources.inputs import Source, read_source
from fieldsieve.sources.reports import write_csv, write_json
from fieldsieve.sources.sheets import LabelCatalog, RuleSet
from fieldsieve.sources.versions import Version, new_version, publish_table, write_table

GRADERS = ("rule", "llm")

# The source of LLM advice: a table of stored replies or a live service.
Advisor = Source | LiveAdvisor


@dataclass(frozen=True)
class GradingSetup:
    """Model location, reference data and settings for an analysis.

    Without `risk_rules`, labels alone determine the level. `examples` and the optional `dictionary`
    are used only if `model_dir` contains no model yet or `retrain` is set.
    """

    model_dir: str
    label_catalog: Source
    risk_rules: Source | None = None
    examples: Source | None = None
    retrain: bool = False
    review_threshold: float = REVIEW_THRESHOLD
    dictionary: Source | None = None

    @classmethod
    def with_defaults(
        cls,
        spark: SparkSession,
        model_dir: str,
        label_catalog: Source | None = None,
        risk_rules: Source | None = None,
        examples: Source | None = None,
    ) -> GradingSetup:
        """Create a config that uses the packaged sheets and examples for any omitted source."""
        overrides = zip(defaults.FILES, (label_catalog, risk_rules, examples))
        sources = (
            defaults.load_default_table(spark, name) if source is None else source
            for name, source in overrides
        )
        return cls(model_dir, *sources)

    def load(self, spark: SparkSession) -> Analyzer:
        labels = LabelCatalog.read(spark, self.label_catalog)
        rule_set = RuleSet.read(spark, self.risk_rules)
        model = ensure_model(
            spark,
            self.model_dir,
            self.examples,
            retrain=self.retrain,
            dictionary=self.dictionary,
        )
        return Analyzer(model, labels, rule_set, self.review_threshold)


def analyze_catalog(
    spark: SparkSession,
    fields: Source,
    config: GradingSetup,
    report_dir: str,
    grader: str = "rule",
    advisor: Advisor | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Analyse a field catalogue, publish the reports and return the analysis.

    Writes a new version of `report_dir` with `analysis` (Parquet), `flat` (CSV) and `nested`
    (JSON). The `llm` grader merges in advice from `advisor`, a table of replies or a live service.
    It writes invalid replies to `rejected_replies` and records the `fields_without_advice` count
    in the version's manifest. `byte_order_mark` applies to the CSV files.
    """
    advisor = _resolve_advisor(grader, advisor)
    records = clean_records(read_fields(spark, fields))
    analyzer = config.load(spark)
    with new_version(spark, report_dir) as version:
        return _write_reports(
            records, ["field_id"], analyzer, advisor, version, byte_order_mark
        )


def analyze_catalog_with_defaults(
    spark: SparkSession,
    fields: Source,
    report_dir: str,
    model_dir: str | None = None,
    byte_order_mark: bool = False,
    **overrides: Source,
) -> DataFrame:
    """Run `analyze_catalog` with the packaged sheets and examples, unless given in `overrides`.

    The model is trained on the first run and saved to `model_dir` (default: `<report_dir>/model`).
    """
    config = GradingSetup.with_defaults(
        spark, model_dir or f"{report_dir}/model", **overrides
    )
    return analyze_catalog(
        spark, fields, config, report_dir, byte_order_mark=byte_order_mark
    )


def analyze_uploads(
    spark: SparkSession,
    files: Source,
    config: GradingSetup,
    report_dir: str,
    grader: str = "rule",
    advisor: Advisor | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Analyse every valid upload and return a summary of each upload.

    Writes the same reports as `analyze_catalog`. Their rows include `file_id`, `record_no` and a
    `field_id` of the form `<file_id>:<record_no>`. Also writes the `summary`, and a `quarantine`
    table of rejected files with their rejection reasons.
    """
    advisor = _resolve_advisor(grader, advisor)
    files = uploads.read_uploads(spark, files)
    parsed = uploads.parse_uploads(files)
    rows = uploads.upload_rows(parsed).drop("label")
    records = clean_records(
        rows.withColumn("field_id", F.concat_ws(":", "file_id", "record_no"))
    )
    analyzer = config.load(spark)
    with new_version(spark, report_dir) as version:
        uploads.refused_uploads(parsed, files).write.parquet(
            f"{version.path}/quarantine"
        )
        keys = ["field_id", "file_id", "record_no"]
        analysis = _write_reports(
            records, keys, analyzer, advisor, version, byte_order_mark
        )
        return write_table(
            summarize_uploads(analysis, parsed), f"{version.path}/summary"
        )


def validate_uploads(
    spark: SparkSession, files: Source, quarantine_dir: str
) -> DataFrame:
    """Parse a table or directory of uploads, and quarantine rejected files with their reasons."""
    files = uploads.read_uploads(spark, files)
    parsed = uploads.parse_uploads(files)
    publish_table(uploads.refused_uploads(parsed, files), quarantine_dir)
    return parsed


def analyze_scans(
    spark: SparkSession,
    fields: Source,
    cells: Source,
    config: GradingSetup,
    report_dir: str,
) -> DataFrame:
    """Analyse the catalogue fields that have scanned values, using all of those values."""
    records = clean_records(read_fields(spark, fields))
    value_counts = count_values(filter_non_empty_cells(read_source(spark, cells)))
    analysis = config.load(spark).analyze_values(records, value_counts)
    return publish_table(documents.scan_report(analysis, ["field_id"]), report_dir)


def analyze_tables(
    spark: SparkSession,
    tables: Mapping[str, Source],
    config: GradingSetup,
    report_dir: str,
) -> DataFrame:
    """Analyse every string and integer column of the given tables with a full scan."""
    table_dfs = {name: read_source(spark, table) for name, table in tables.items()}
    unpivoted = unpivot_tables(table_dfs, TEXT_AND_INTEGER_TYPES)
    analysis = config.load(spark).analyze_values(
        clean_records(unpivoted.fields), unpivoted.counted
    )
    report = documents.scan_report(analysis, ["table_name", "column_name", "data_type"])
    with limit_partition_size(spark, table_dfs):
        return publish_table(report, report_dir)


def _resolve_advisor(grader: str, advisor: Advisor | None) -> Advisor | None:
    if grader not in GRADERS:
        raise ValueError(f"Unknown grader {grader!r}: use {' or '.join(GRADERS)}")
    if grader == "llm" and advisor is None:
        raise ValueError("The grader llm needs a table of replies or a live advisor")
    return advisor if grader == "llm" else None


def _analyze_with_advice(
    records: DataFrame, analyzer: Analyzer, advisor: Advisor, version: Version
) -> DataFrame:
    def with_advice(fields: DataFrame, replies: DataFrame) -> DataFrame:
        rejected_text = F.when(F.col("status") != "ok", F.col("reply_text"))
        parsed = advice.parse_deliveries(replies).withColumn(
            "reply_text", rejected_text
        )
        parsed = store(parsed, "replies")
        advice.rejected_replies(parsed).write.parquet(
            f"{version.path}/rejected_replies"
        )
        return advice.with_latest_advice(fields, parsed)

    if isinstance(advisor, LiveAdvisor):
        analysis = store(analyzer.analyze(records), "analysis")
        analysis_with_advice = with_advice(
            analysis, advisor.consult(documents.advisor_prompts(analysis))
        )
    else:
        # Join stored replies before the analysis, while rows are a fraction of their final size.
        analysis_with_advice = analyzer.analyze(
            with_advice(records, read_source(records.sparkSession, advisor))
        )
    return advice.merge_advice(analysis_with_advice)


def _write_reports(
    records: DataFrame,
    keys: Sequence[str],
    analyzer: Analyzer,
    advisor: Advisor | None,
    version: Version,
    byte_order_mark: bool,
) -> DataFrame:
    if advisor is None:
        analysis = analyzer.analyze(records)
    else:
        analysis = _analyze_with_advice(records, analyzer, advisor, version)
    stored_analysis = write_compressed(
        analysis.drop("rule_hits"), f"{version.path}/analysis"
    )
    flat = documents.flat_report(stored_analysis, keys)
    write_csv(flat, f"{version.path}/flat", byte_order_mark, stored_analysis.count())
    write_json(documents.nested_report(stored_analysis, keys), f"{version.path}/nested")
    if advisor is not None:
        version.details["fields_without_advice"] = stored_analysis.filter(
            "reply_id IS NULL"
        ).count()
    return stored_analysis
