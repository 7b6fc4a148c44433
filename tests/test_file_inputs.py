"""Tests that a synthetic catalog keeps its ids and gives the same results in every file format."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from fieldsieve.plans import analysis, training
from fieldsieve.sources.fields import read_fields
from fieldsieve.sources.versions import current_version
from tests.support import make_timestamp, collect_by_key, make_column_values, make_table

FIELDS = [
    {
        "field_id": 70,
        "table_name": "t",
        "column_name": "aaa",
        "broad_label": "first",
        "label": "x",
    },
    {
        "field_id": 1,
        "table_name": "t",
        "column_name": "bbb",
        "broad_label": "second",
        "label": "x",
    },
]
WRITERS = {
    "fields.parquet": lambda path: pq.write_table(pa.Table.from_pylist(FIELDS), path),
    "fields.csv": lambda path: pyarrow.csv.write_csv(
        pa.Table.from_pylist(FIELDS), path
    ),
    "fields.jsonl": lambda path: path.write_text("\n".join(map(json.dumps, FIELDS))),
    "bare.json": lambda path: path.write_text(json.dumps(FIELDS)),
    "wrapped.json": lambda path: path.write_text(
        json.dumps({"records": FIELDS}, indent=1)
    ),
}


def write_input_file(input_dir: Path, file_name: str) -> Path:
    WRITERS[file_name](input_dir / file_name)
    return input_dir / file_name


@pytest.mark.parametrize("name", WRITERS)
def test_every_format_preserves_ids_and_all_columns(spark, tmp_path, name):
    assert collect_by_key(read_fields(spark, write_input_file(tmp_path, name))) == {
        f["field_id"]: f for f in FIELDS
    }


def test_advice_column_values_and_labels_map_to_json_field_ids(
    spark, tmp_path, example_setup
):
    fields_path = write_input_file(tmp_path, "wrapped.json")
    reply = {
        "field_id": 1,
        "received_at": make_timestamp(1),
        "reply_text": '{"level": "L4"}',
    }
    replies_df = make_table(spark, "advisor_replies", [reply])
    graded_df = analysis.analyze_catalog(
        spark, fields_path, example_setup, f"{tmp_path}/a", "llm", replies_df
    )
    grading_sources = dict(graded_df.select("column_name", "grading_source").collect())
    assert grading_sources == {"aaa": "rule", "bbb": "rule+llm"}
    assert current_version(spark, f"{tmp_path}/a").details == {
        "fields_without_advice": 1
    }

    values_df = make_column_values(spark, {70: ["sk-made-up"], 1: ["plain"]})
    scanned_df = analysis.analyze_scans(
        spark, fields_path, values_df, example_setup, f"{tmp_path}/s"
    )
    matched_patterns = dict(scanned_df.select("field_id", "matched_patterns").collect())
    assert matched_patterns == {70: ["secret_token"], 1: []}

    training.train_model(spark, fields_path, f"{tmp_path}/m", "broad_label")
    predictions_df = training.predict_categories(
        spark, fields_path, f"{tmp_path}/m", f"{tmp_path}/p"
    )
    labels = dict(predictions_df.select("field_id", "predicted_category").collect())
    assert labels == {70: "first", 1: "second"}


def test_writes_a_summary_row_for_every_upload(spark, tmp_path, example_setup):
    upload = {"file_name": "a.csv", "file_text": "table_name,column_name\nt,c"}
    uploads_df = make_table(spark, "catalog_files", [upload] * 60)
    analysis.analyze_uploads(spark, uploads_df, example_setup, str(tmp_path))
    assert (
        spark.read.parquet(
            f"{current_version(spark, str(tmp_path)).path}/summary"
        ).count()
        == 60
    )
