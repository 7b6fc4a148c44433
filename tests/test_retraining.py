"""Tests for training on semi-structured records and previewing the impact of retraining."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from fieldsieve.plans.retraining import preview_retraining
from fieldsieve.queries.classifying import classify_loose_records
from fieldsieve.queries.dataset import Dataset
from fieldsieve.queries.evaluating import retrain_impact
from fieldsieve.sources.models import load_model
from tests.support import collect_by_key, make_table


def test_semi_structured_records_use_raw_values_for_features_and_evidence(
    spark, tmp_path
):
    records = [
        {"column_name": "proof_no", "column_comment": "证件", "label": " identity "},
        {"column_name": "title", "label_id": "public", "is_unique": 0},
        {
            "column_name": "proof_no",
            "nullable": "Y",
            "is_unique": "false",
            "is_primary_key": "",
        },
        {
            "column_name": "title",
            "sample_values": ["", "a|b"],
            "label": None,
            "label_id": "unused",
        },
    ]
    text = json.dumps([{"table_name": ""} | record for record in records])
    files = [
        {"file_name": "a.json", "file_text": text},
        {"file_name": "b.json", "file_text": "[{"},
    ]
    make_table(spark, "catalog_files", files).write.parquet(
        f"{tmp_path}/catalog_files.parquet"
    )
    rows = collect_by_key(classify_loose_records(spark, str(tmp_path)), "record_no")
    assert [
        (rows[n]["label"], rows[n]["predicted_category"]) for n in sorted(rows)
    ] == [
        ("identity", "identity"),
        ("public", "public"),
        ("", "identity"),
        ("", "public"),
    ]
    assert "column_comment_证件" in rows[1]["feature_text"]
    assert "nullable_y primary_key_ unique_false " in rows[3]["feature_text"]
    assert (rows[2]["evidence_features"], rows[3]["evidence_features"]) == (
        [],
        ["唯一字段"],
    )
    assert "sample_count_1" in rows[4]["feature_text"].split()


def test_preview_matches_diff_of_separate_analyses(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    diffs = collect_by_key(retrain_impact(spark, dataset.folder))
    current_analyzer = replace(
        dataset.analyzer(), model=load_model(spark, dataset.model_dir("backtest"))
    )
    before = collect_by_key(current_analyzer.analyze(dataset.records()))
    after = collect_by_key(dataset.analysis())
    columns = ["label_id", "level", "requires_review"]
    assert diffs
    assert diffs.keys() == {
        k for k in before if any(before[k][c] != after[k][c] for c in columns)
    }
    for key, row in diffs.items():
        old, new = before[key], after[key]
        assert all(
            (row[f"old_{c}"], row[f"new_{c}"]) == (old[c], new[c]) for c in columns
        )
        assert row["new_confidence"] == new["classification_confidence"]
        assert row["is_weakened"] == any(
            new[column] < old[column] for column in columns[1:]
        )


def test_preview_rejects_overwriting_current_model(spark, example_setup):
    with pytest.raises(ValueError, match="folder of its own"):
        preview_retraining(
            spark, "fields", example_setup, "examples", example_setup.model_dir + "/"
        )
