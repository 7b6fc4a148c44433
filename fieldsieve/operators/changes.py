"""Field versioning based on the initial catalogue row and subsequent change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.levels import is_below
from fieldsieve.operators.scale import latest_per_key

# The latest version wins. Catalogue rows have a null change_id, so changes win timestamp ties.
VERSION_ORDER = ["version_at", "change_id"]
VERSION_COLUMNS = ["field_id", "change_id", "version_at", "is_dropped"]


def to_initial_versions(catalog: DataFrame) -> DataFrame:
    """Convert catalogue rows to the initial versions of their fields."""
    defaults = {"change_id": F.lit(None).cast("long"), "is_dropped": F.lit(False)}
    return catalog.withColumnRenamed("listed_at", "version_at").withColumns(defaults)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per field, handling late, duplicate and out-of-order records."""
    versions = changes.withColumnRenamed("changed_at", "version_at")
    return latest_per_key(versions, ["field_id"], VERSION_ORDER)


def filter_newer_versions(versions: DataFrame, stored_analysis: DataFrame) -> DataFrame:
    """Keep `versions` newer than any stored analysis, adding its `old_label_id` and `old_level`."""
    previous = stored_analysis.select(
        "field_id",
        F.struct(*VERSION_ORDER).alias("old_version"),
        F.col("label_id").alias("old_label_id"),
        F.col("level").alias("old_level"),
    )
    old_version = F.col("old_version")
    joined = versions.join(previous.hint("merge"), "field_id", "left")
    newer = joined.filter(
        old_version.isNull() | (old_version < F.struct(*VERSION_ORDER))
    )
    return newer.drop("old_version")


def compute_grade_changes(regraded: DataFrame) -> DataFrame:
    """Return each regraded field's old and new grade, ignoring drops of nonexistent fields."""
    old_level = F.col("old_level")
    new_level = F.col("level")
    outcome = (
        F.when(F.col("is_dropped"), "dropped")
        .when(old_level.isNull(), "added")
        .otherwise("updated")
    )
    return regraded.filter(old_level.isNotNull() | new_level.isNotNull()).select(
        "field_id",
        "change_id",
        outcome.alias("outcome"),
        "old_label_id",
        "old_level",
        F.col("label_id").alias("new_label_id"),
        new_level.alias("new_level"),
        F.col("requires_review").alias("new_requires_review"),
        (new_level.isNotNull() & is_below(new_level, old_level)).alias("is_downgrade"),
    )
