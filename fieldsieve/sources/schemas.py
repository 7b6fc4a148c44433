"""The columns of the standard input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

REQUIRED_COLUMNS = ["column_name", "table_name"]
COMMENT_COLUMNS = ["table_comment", "column_comment", "business_context"]
TEXT_COLUMNS = [
    "table_name",
    "table_comment",
    "column_name",
    "column_comment",
    "data_type",
    "sample_value",
    "business_context",
]
FLAG_COLUMNS = ["nullable", "is_primary_key", "is_unique"]
# Where an input has both, the first one holds the label.
LABEL_COLUMNS = ["label", "label_id"]

# A field as an exporting tool writes it, all text, and as a clean record.
EXPORT_COLUMNS = [*TEXT_COLUMNS, "sample_values", *FLAG_COLUMNS]
RECORD_COLUMNS = [*TEXT_COLUMNS, "samples", *FLAG_COLUMNS]

_EXPORT = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)

# The tables that grow, for streams, which cannot infer a schema.
TABLE_SCHEMAS = {
    "field_catalog": f"field_id bigint, {_EXPORT}, listed_at timestamp",
    "field_changes": (
        f"change_id bigint, field_id bigint, changed_at timestamp, is_dropped boolean, {_EXPORT}"
    ),
    "column_values": "field_id bigint, row_no bigint, cell_text string, scanned_at timestamp",
    "labeled_fields": (
        f"example_id bigint, {_EXPORT}, label_id string, broad_label string, "
        "label_confidence double, pattern_hints string, labeled_at timestamp"
    ),
    "catalog_files": "file_id bigint, file_name string, uploaded_at timestamp, file_text string",
    "advisor_replies": (
        "reply_id bigint, field_id bigint, advisor string, received_at timestamp, reply_text string"
    ),
    "field_reviews": (
        "review_id bigint, field_id bigint, reviewed_at timestamp, suggested_level string, "
        "rule_ids string, need_manual_review string"
    ),
}


def require_columns(frame: DataFrame, names: Iterable[str], what: str) -> None:
    """Refuse `frame`, before any job runs, unless it has all the columns `names`."""
    if missing := sorted(set(names) - set(frame.columns)):
        raise ValueError(f"Columns missing from the {what}: {', '.join(missing)}")
