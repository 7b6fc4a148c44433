"""Preview the impact of a retrained model before it replaces the current one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.levels import is_below
from fieldsieve.operators.analysis import Analyzer
from fieldsieve.operators.features import METADATA_COLUMNS
from fieldsieve.operators.tfidf import with_rare_term_entries
from fieldsieve.plans.analysis import GradingSetup
from fieldsieve.plans.training import train_model
from fieldsieve.sources.fields import clean_records, read_fields
from fieldsieve.sources.files import Location
from fieldsieve.sources.inputs import Source
from fieldsieve.sources.schemas import RECORD_COLUMNS

# Maps each name in the comparison output to its source column in the analysis.
COMPARISON_COLUMNS = {
    "label_id": "label_id",
    "confidence": "classification_confidence",
    "level": "level",
    "requires_review": "requires_review",
}


def preview_retraining(
    spark: SparkSession,
    fields: Source,
    config: GradingSetup,
    examples: Source,
    new_model_dir: str,
) -> DataFrame:
    """Train on `examples`, save to `new_model_dir` and return the fields whose results change.

    The new model reuses the settings and dictionary of the model in `config`, which is unchanged.
    A field is returned if its label, level or review requirement changes. `is_weakened` is true if
    its level drops or it no longer requires review.
    """
    if Location(spark, new_model_dir).uri() == Location(spark, config.model_dir).uri():
        raise ValueError("The new model needs a folder of its own")
    baseline = config.load(spark)
    train_kwargs = {
        "settings": baseline.model.settings,
        "dictionary": baseline.model.dictionary,
    }
    candidate = replace(
        baseline, model=train_model(spark, examples, new_model_dir, **train_kwargs)
    )

    records = clean_records(read_fields(spark, fields)).select(
        "field_id", *RECORD_COLUMNS
    )
    match_cols = ["matched_patterns", "feature_text", "rule_hits"]
    matched = baseline.match(records).select("field_id", *METADATA_COLUMNS, *match_cols)
    matched = with_rare_term_entries(
        matched, old_entries=baseline.model.terms, new_entries=candidate.model.terms
    )
    comparison = _with_analysis_result(
        _with_analysis_result(matched, baseline, "old"), candidate, "new"
    )
    before, after = F.col("old"), F.col("new")
    is_review_waived = before.requires_review & ~after.requires_review
    return comparison.filter(
        before.dropFields("confidence") != after.dropFields("confidence")
    ).select(
        "field_id",
        *(
            F.col(prefix)[name].alias(f"{prefix}_{name}")
            for name in COMPARISON_COLUMNS
            for prefix in ("old", "new")
        ),
        (is_below(after.level, before.level) | is_review_waived).alias("is_weakened"),
    )


def _with_analysis_result(
    matched: DataFrame, analyzer: Analyzer, name: str
) -> DataFrame:
    """Add the analysis result as struct column `name`, so models can be compared without a join."""
    result = F.struct(
        *(F.col(column).alias(alias) for alias, column in COMPARISON_COLUMNS.items())
    )
    return analyzer.judge(matched, f"{name}_entries").select(
        *matched.columns, result.alias(name)
    )
