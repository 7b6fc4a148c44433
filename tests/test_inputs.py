"""Tests for reading field lists, label sheets and rule sheets in the supported formats."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from fieldsieve.sources.fields import clean_records, read_examples, read_fields
from fieldsieve.sources.sheets import LabelCatalog, RuleSet
from tests.support import (
    EXAMPLES,
    collect_by_key,
    make_records,
    collect_rows,
    make_sheet,
)

SAMPLE_CASES = [
    ('[" a ", 7, null, "", "a"]', "x", [" a ", "7", "a"]),
    ('["a", "b"', None, ['["a", "b"']),
    ('["a"]|["b"]', None, ['["a"]', '["b"]']),
    ("a|b || c;d", None, ["a|b", "c;d"]),
    (" a ; ;a；b ", None, ["a", "a；b"]),
    ("甲；乙", None, ["甲", "乙"]),
    (None, " a|b ", ["a|b"]),
    ("[]", " a ", [" a "]),
    ("|", None, []),
    (" ", " ", [" "]),
    (None, None, []),
]


def test_parses_sample_values_in_all_supported_formats(spark):
    rows = (
        {"sample_values": values, "sample_value": value}
        for values, value, _ in SAMPLE_CASES
    )
    records = collect_by_key(make_records(spark, *rows))
    assert [records[n]["samples"] for n in sorted(records)] == [
        case[2] for case in SAMPLE_CASES
    ]


RECORD = {
    "column_name": "c",
    "table_name": "t",
    "sample_values": ["007", "NA"],
    "nullable": True,
}
FILES = {
    "fields.csv": 'column_name,table_name,sample_values,nullable\r\nc,t,"007|\nNA",是\r\n',
    "bare.json": json.dumps([RECORD]),
    "wrapped.JSON": json.dumps({"data": [RECORD]}, indent=2),
    "lines.jsonl": json.dumps(RECORD),
}


@pytest.mark.parametrize("name", FILES)
def test_all_file_formats_produce_same_record(spark, tmp_path, name):
    (tmp_path / name).write_text(FILES[name], encoding="utf-8-sig")
    for source in (tmp_path / name, tmp_path):
        (record,) = collect_rows(clean_records(read_fields(spark, source)))
        assert (record["table_name"], record["column_name"]) == ("t", "c")
        assert (record["samples"], record["nullable"]) == (["007", "NA"], True)
        assert (record["column_comment"], record["is_unique"]) == ("", None)


def test_table_prefix_reads_from_spark_catalog(spark):
    make_sheet(spark, {"table_name": "t", "column_name": "c"}).createOrReplaceTempView(
        "listed"
    )
    assert read_fields(spark, "table:listed").count() == 1


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    with pytest.raises(ValueError, match="column_name, table_name"):
        clean_records(make_sheet(spark, {"data_type": "int"}))
    with pytest.raises(ValueError, match="label, table_name"):
        read_examples(spark, make_sheet(spark, {"column_name": "c"}))
    (tmp_path / "other.json").write_text('{"rows": []}')
    with pytest.raises(ValueError, match="other.json.*column_name, table_name"):
        read_fields(spark, tmp_path / "other.json")


def test_label_column_takes_precedence_over_label_id_even_when_null(spark):
    row = {"table_name": "t", "column_name": "c", "label_id": " email "}
    assert read_examples(spark, make_sheet(spark, row)).first().label == "email"
    assert (
        read_examples(spark, make_sheet(spark, row | {"label": None})).first().label
        == ""
    )


def test_label_csv_deduplication_keeps_last_row(spark, tmp_path):
    csv_text = (EXAMPLES / "labels.csv").read_text(
        encoding="utf-8"
    ) + " email ,New,,,Y,,,a||b,\n"
    (tmp_path / "labels.csv").write_text(csv_text, encoding="utf-8")
    rows = LabelCatalog.read(spark, tmp_path / "labels.csv").rows
    (email,) = (row for row in rows if row["label_id"] == "email")
    assert (email["line_no"], email["category"], email["controls"]) == (
        9,
        "New",
        ["a", "b"],
    )


def test_rejects_label_sheet_with_missing_columns(spark):
    with pytest.raises(ValueError, match="category, controls"):
        LabelCatalog.read(spark, make_sheet(spark, {"label_id": "a"}))


def test_rules_of_equal_priority_apply_in_line_order(spark):
    rule_set = RuleSet.read(spark, EXAMPLES / "rules.csv")
    assert [rule["rule_id"] for rule in rule_set.rows] == [
        f"LIB-{n}" for n in range(1, 6)
    ]


def test_rule_defaults_apply_to_missing_columns_but_not_blank_cells(spark):
    (rule,) = RuleSet.read(spark, make_sheet(spark, {"rule_id": "a"})).rows
    assert (rule["minimum_level"], rule["priority"], rule["review_required"]) == (
        "L2",
        0,
        False,
    )
    sheet_with_blanks = make_sheet(
        spark, {"rule_id": "a", "minimum_level": ""}, {"enabled": "y"}
    )
    (rule,) = RuleSet.read(spark, sheet_with_blanks).rows
    assert (rule["line_no"], rule["minimum_level"]) == (2, "")


def test_rejects_non_integer_priority(spark):
    with pytest.raises(PySparkException, match="not an integer: 1.5"):
        RuleSet.read(spark, make_sheet(spark, {"rule_id": "a", "priority": "1.5"}))


HEADER = "table_name,column_name\n"
# Synthetic test files that are intentionally malformed.
BROKEN_FILES = {
    "quote.csv": (
        HEADER + 't,a\nt,"b\nt,c\nt,d\n',
        "quote in record 2 is never closed",
    ),
    "long.csv": (HEADER + "t,a\nt,b,,a@example.com\n", "record 2 has more cells"),
    "lines.json": (f"{json.dumps(RECORD)}\n" * 2, "text follows"),
    "cut.json": (json.dumps([RECORD] * 2)[:-9], "not valid JSON"),
    "numbers.json": ("[1]", "not an array of objects"),
}


@pytest.mark.parametrize("name", BROKEN_FILES)
def test_malformed_file_error_includes_filename_and_cause(spark, tmp_path, name):
    text, cause = BROKEN_FILES[name]
    (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match=f"{name}.*{cause}"):
        read_fields(spark, tmp_path)


def test_rejects_rule_csv_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "rules.csv").write_text('rule_id,explanation\nA,"open\nB,closed\n')
    with pytest.raises(ValueError, match="never closed"):
        RuleSet.read(spark, tmp_path / "rules.csv")


def test_directory_read_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "t,a\n\nshort\n")
    (tmp_path / "b.CSV").write_text("data_type,column_name,table_name\nint,b,u")
    rows = (
        read_fields(spark, tmp_path)
        .select("table_name", "column_name", "data_type")
        .collect()
    )
    assert sorted(rows) == [("short", None, None), ("t", "a", None), ("u", "b", "int")]
    (tmp_path / "c.json").write_text("[]")
    with pytest.raises(ValueError, match="mixes csv with json"):
        read_fields(spark, tmp_path)


def test_reads_json_document_across_input_splits(spark, tmp_path):
    records = [
        RECORD | {"field_id": 3 * n, "note": "{}" * (n % 5), "x": {"y": n}}
        for n in range(4000)
    ]
    (tmp_path / "big.json").write_text(
        json.dumps({"data": [RECORD], "n": 1, "records": records})
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = collect_by_key(read_fields(spark, tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = {key: (row["note"], json.loads(row["x"])) for key, row in rows.items()}
    assert actual == {
        record["field_id"]: (record["note"], record["x"]) for record in records
    }
