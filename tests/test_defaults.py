"""Tests for grading with the packaged sheets and examples. Sample values are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from fieldsieve import defaults
from fieldsieve.plans.analysis import (
    GradingSetup,
    analyze_catalog,
    analyze_catalog_with_defaults,
)
from fieldsieve.queries.dataset import Dataset
from fieldsieve.queries.grading import analyze_with_defaults
from fieldsieve.sources.versions import current_version
from tests.support import collect_by_key, make_sheet

PATTERNS_BY_MINIMUM_LEVEL = {
    "L3": {"mobile_phone", "email", "ip_address"},
    "L4": {"id_number", "bank_card", "secret_token", "location"},
}


def test_defaults_grade_common_fields(spark, tmp_path):
    fields = [
        ("user_profile", "phone_number", "", "15400001234"),
        ("app_config", "client_secret", "", "sk-made-up"),
        ("public_notice", "public_title", "", "Library closed on Monday"),
        ("notice", "public_title", "公开公告的标题", "系统升级通知"),
    ]
    column_names = ["table_name", "column_name", "column_comment", "sample_value"]
    catalog_df = make_sheet(
        spark, *(dict(zip(column_names, field)) for field in fields)
    )
    graded_df = analyze_catalog_with_defaults(
        spark, catalog_df, str(tmp_path), byte_order_mark=True
    )
    assert graded_df.orderBy("field_id").select("label_id", "level").collect() == [
        ("mobile_phone", "L3"),
        ("auth_token", "L4"),
        ("public_content", "L1"),
        ("public_content", "L1"),
    ]
    files = list(Path(current_version(spark, str(tmp_path)).path).glob("flat/*.csv"))
    assert files and all(
        file.read_bytes().startswith(b"\xef\xbb\xbffield_id,") for file in files
    )


def test_every_label_except_the_fallback_has_examples(spark):
    labels = {
        row.label_id
        for row in defaults.load_default_table(spark, "labels.csv").collect()
    }
    example_labels = {
        row.label
        for row in defaults.load_default_table(spark, "examples.csv").collect()
    }
    assert labels ^ example_labels == {"unknown"}


def test_exported_defaults_match_packaged_results_and_patterns_set_minimum_levels(
    spark, data_root, tmp_path
):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    packaged_df = analyze_with_defaults(spark, dataset.folder)
    config = GradingSetup(f"{tmp_path}/model", *defaults.export(spark, str(tmp_path)))
    exported_df = analyze_catalog(
        spark, dataset.catalog(), config, f"{tmp_path}/report"
    )
    rows = collect_by_key(packaged_df)
    assert rows == collect_by_key(exported_df.select(packaged_df.columns))
    for level, patterns in PATTERNS_BY_MINIMUM_LEVEL.items():
        assert (
            min(
                r["level"]
                for r in rows.values()
                if patterns & set(r["matched_patterns"])
            )
            == level
        )
    with pytest.raises(FileExistsError, match="labels.csv"):
        defaults.export(spark, str(tmp_path))
