"""Test upload parsing against Python's CSV and JSON parsers. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json

import pytest

from fieldsieve.plans.analysis import validate_uploads
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.inputs import read_source
from tests.support import (
    collect_by_key,
    generate_random_texts,
    collect_rows,
    make_table,
)

NAMES = '"table_name": "t", "column_name": "c"'
JSON_EDGE_CASES = [
    None,
    "[]",
    "7",
    "null",
    "[1]",
    "[null]",
    "[[]]",
    '{"records": null, "data": [{NAMES}]}',
    '{"records": "[]"}',
    '{"records": {NAMES}}',
    '{"data": [{NAMES}], "records": [{NAMES}, {}]}',
    '{"data": [{NAMES}], "rows": 1}',
    '[{"table_name": null}, {"column_name": 5, "label_id": " x ", "Label": "y"}]',
    '[{NAMES, "table_name": "last", "nullable": false, "sample_values": ["", null, 1, "a|b"]}]',
    '[{NAMES, "label": null, "label_id": "a"}, {"label_id": "b", "sample_values": "[1]"}]',
    '[{NAMES, "sample_values": [null], "sample_value": " v "}]',
    "[{NAMES}] x",
    "[{NAMES}, 1]",
    "[{NAMES},]",
]


def parse_csv(text: str) -> tuple[set, list[dict]] | None:
    # Append a sentinel row to detect an unclosed quote at the end of the input.
    *rows, last_row = filter(None, csv.reader(io.StringIO(text + "\nEND", newline="")))
    header, *data_rows = rows or [[]]
    if last_row != ["END"] or any(len(row) > len(header) for row in data_rows):
        return None
    return set(header), [dict(reversed(list(zip(header, row)))) for row in data_rows]


def parse_json(text: str) -> tuple[set, list[dict]] | None:
    try:
        payload = json.loads(text)
    except ValueError:
        return None
    match payload:
        case {"records": records} | {"data": records} | [*records]:
            if isinstance(records, list) and all(
                isinstance(item, dict) for item in records
            ):
                return set().union(*records), records
        case {}:
            return set(), []
    return None


def parse(upload: dict) -> tuple[dict, list[dict]]:
    """Return an upload's expected validation result and its records (empty if invalid)."""
    text = (upload["file_text"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    file_format = "json" if upload["file_name"].lower().endswith(".json") else "csv"
    parsed = text.strip() and (parse_json if file_format == "json" else parse_csv)(text)
    columns, records = parsed or (set(), [])
    missing_columns = sorted({"table_name", "column_name"} - columns)
    validation = {
        "file_id": upload["file_id"],
        "file_format": file_format,
        "status": (
            "malformed"
            if not parsed
            else "missing_columns" if missing_columns else "ok"
        ),
        "missing_columns": missing_columns if parsed else None,
        "record_count": len(records) if parsed else None,
        "label_column": min(columns & {"label", "label_id"}, default=None),
    }
    return validation, [] if missing_columns else records


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def usable_records(files_df, file_format: str):
    for validation, records in map(parse, collect_rows(files_df)):
        if validation["file_format"] == file_format:
            for record_no, record in enumerate(records, 1):
                yield {
                    "file_id": validation["file_id"],
                    "record_no": record_no,
                }, validation, record


@pytest.fixture(scope="module", params=["given", "odd"])
def upload_dir(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    bodies = generate_random_texts([*'"",,, a\\\n', "\r\n", "007", '""'], 3000, 10)
    headers = [
        "table_name,column_name,label,table_name\n",
        '"column_name","table_name"\r\n',
        "",
    ]
    csv_texts = [headers[n % 3] + body for n, body in enumerate(bodies)]
    csv_texts.append(headers[0] + '"' + 'long ""cell"", ' * 8000 + '",c')
    files = [{"file_name": "a.txt", "file_text": text} for text in csv_texts]
    json_texts = (text and text.replace("NAMES", NAMES) for text in JSON_EDGE_CASES)
    files += [{"file_name": "b.Json", "file_text": text} for text in json_texts]
    temp_dir = tmp_path_factory.mktemp("uploads")
    make_table(spark, "catalog_files", files).write.parquet(
        f"{temp_dir}/catalog_files.parquet"
    )
    return str(temp_dir)


@pytest.fixture
def files(spark, upload_dir):
    return Dataset(spark, upload_dir).table("catalog_files")


def test_validates_upload_directory_and_quarantines_rejected_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    file_contents = {
        "清单 1+.csv": "column_name,table_name\nc,t",
        "cut.json": "[{",
        "few.txt": "table_name",
        "empty.csv": "",
        "_hidden.csv": "column_name,table_name\nc,t",
        "z.tsv": "column_name\ttable_name\nc\tt",
    }
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8-sig")
    parsed = collect_by_key(
        validate_uploads(spark, tmp_path / "in", f"{tmp_path}/refused"), "file_name"
    )
    expected_statuses = [
        "ok",
        "malformed",
        "missing_columns",
        "malformed",
        "ok",
        "missing_columns",
    ]
    assert {name: row["status"] for name, row in parsed.items()} == dict(
        zip(file_contents, expected_statuses)
    )
    rejected = collect_by_key(read_source(spark, tmp_path / "refused"), "file_name")
    assert {name: row["cause"] for name, row in rejected.items()} == {
        "cut.json": "the file is not valid JSON",
        "few.txt": "columns are missing: column_name",
        "empty.csv": "the file is empty",
        "z.tsv": "columns are missing: column_name, table_name",
    }
