"""End-to-end tests for the analysis jobs, from input files to reports."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from fieldsieve import cli
from fieldsieve.functions.profiles import PROFILE_SCALARS
from fieldsieve.plans import analysis, catalog
from fieldsieve.queries import grading
from fieldsieve.queries.sql import load_query_sql
from fieldsieve.sources.reports import write_csv
from fieldsieve.sources.versions import current_version
from tests.support import (
    EXAMPLES,
    collect_by_key,
    read_csv_rows,
    connect_duckdb,
    generate_random_texts,
    make_sheet,
    fetch_sql_rows,
)

FIELDS = EXAMPLES / "fields.json"


def test_analysis_grades_example_fields_and_is_idempotent(
    spark, tmp_path, example_setup
):
    for _ in range(2):
        rows = analysis.analyze_catalog(
            spark, FIELDS, example_setup, str(tmp_path)
        ).collect()
    assert {row.column_name: row.level for row in rows} == {
        "mobileNo": "L3",
        "proof_no": "L4",
        "surname": "L4",
        "door_token": "L4",
        "late_fee": "L3",
        "short_title": "L1",
        "vault_shelf": "L3",
    }
    assert {row.column_name for row in rows if row.requires_review} == {
        "surname",
        "vault_shelf",
    }
    report_dir = current_version(spark, str(tmp_path)).path
    assert (
        len(read_csv_rows(f"{report_dir}/flat")) - 1
        == spark.read.json(f"{report_dir}/nested").count()
        == 7
    )


def test_grading_uses_only_labels_when_no_rules_are_configured(
    spark, tmp_path, example_setup
):
    setup = replace(example_setup, risk_rules=None)
    rows = collect_by_key(
        analysis.analyze_catalog(spark, FIELDS, setup, str(tmp_path)), "column_name"
    )
    assert (rows["surname"]["level"], rows["surname"]["matched_rules"]) == ("L3", [])


@pytest.mark.parametrize(
    ("grader", "message"), [("x", "Unknown grader"), ("llm", "needs a table")]
)
def test_rejects_unknown_or_misconfigured_grader(
    spark, tmp_path, example_setup, grader, message
):
    with pytest.raises(ValueError, match=message):
        analysis.analyze_catalog(spark, FIELDS, example_setup, str(tmp_path), grader)


def test_analyzes_catalog_built_from_source_tables(spark, tmp_path, example_setup):
    contacts = make_sheet(
        spark, {"reach": "a@example.com"}, {"reach": "b|c@example.com"}
    )
    catalog.build_catalog(spark, {"contacts": contacts}, f"{tmp_path}/fields")
    graded_df = analysis.analyze_catalog(
        spark, tmp_path / "fields", example_setup, f"{tmp_path}/out"
    )
    (row,) = graded_df.collect()
    assert (row.label_id, row.is_unique, len(row.samples)) == ("email", True, 2)


def test_csv_report_round_trips_special_characters(spark, tmp_path):
    fragments = [
        *'",\\\n\r\t #a字',
        "\r\n",
        "null",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = generate_random_texts(fragments, 4000, 6)
    rows = [{"id": str(n), "a": text, "b": texts[-n]} for n, text in enumerate(texts)]
    reloaded_df = write_csv(make_sheet(spark, *rows), f"{tmp_path}/report")
    assert collect_by_key(reloaded_df, "id") == {row["id"]: row for row in rows}
    assert sorted(read_csv_rows(f"{tmp_path}/report")[1:]) == sorted(
        list(r.values()) for r in rows
    )


@pytest.fixture(scope="module")
def stated(data_dir) -> dict[int, dict]:
    """Return the reference SQL analysis, keyed by field ID and using report column names."""
    rows = fetch_sql_rows(connect_duckdb(data_dir), load_query_sql("analysed_catalog"))
    for row in rows:
        ratios = dict(zip(row["pattern_names"], row["pattern_ratios"]))
        candidates = zip(row["candidate_labels"], row["candidate_probabilities"])
        row.update(
            field_id=row["id"],
            sample_values=row["samples"],
            sample_profile={n: row[n] for n in PROFILE_SCALARS}
            | {"regex_match_ratios": ratios},
            candidates=[
                {"label_id": label, "probability": prob} for label, prob in candidates
            ],
            classification_confidence=row["confidence"],
            grading_source="rule",
            source="rule",
        )
    return {row["id"]: row for row in rows}


def assert_subset_of_row(document: dict, row: dict, size: int) -> None:
    assert len(document) == size
    assert document == {name: row[name] for name in document}


def test_flat_report_matches_reference_sql(spark, data_dir, stated):
    report = collect_by_key(grading.export_flat_report(spark, data_dir))
    assert report.keys() == stated.keys()
    for field_id, row in report.items():
        expected = {name: stated[field_id][name] for name in row}
        joined_lists = {
            name: " | ".join(x) for name, x in expected.items() if isinstance(x, list)
        }
        row["sample_profile"] = json.loads(row["sample_profile"])
        assert_subset_of_row(row, expected | joined_lists, 28)


def test_nested_report_matches_reference_sql(spark, data_dir, stated):
    report = collect_by_key(grading.export_nested_report(spark, data_dir))
    assert report.keys() == stated.keys()
    for field_id, sections in report.items():
        expected = stated[field_id]
        assert_subset_of_row(json.loads(sections["field"]), expected, 11)
        assert_subset_of_row(json.loads(sections["classification"]), expected, 9)
        expected_grade = expected | {"confidence": expected["grading_confidence"]}
        assert_subset_of_row(json.loads(sections["grading"]), expected_grade, 12)


GRADING_ARGS = "--model {model} --labels {examples}/labels.csv --output {tmp}/out"
COMMANDS = {
    "train {examples}/labelled_fields.csv --model {tmp}/m": "open_listing",
    "learn-dictionary {examples}/labelled_fields.csv --output {tmp}/words": "|word",
    "train-synthetic {examples}/templates.jsonl --model {tmp}/m --records 5": "credentials",
    "train-until-target {examples}/templates.jsonl --model {tmp}/m --validation-seeds 1 2": "true",
    "predict {examples}/fields.json --model {model} --output {tmp}/out": "mobile_phone",
    "evaluate {examples}/labelled_fields.csv --output {tmp}/out --test-size 7": "|35 ",
    "analyze {examples}/fields.json --rules {examples}/rules.csv "
    + GRADING_ARGS: "|L4 ",
    "analyze-uploads {examples} " + GRADING_ARGS: "missing_columns",
    "analyze-scans {tmp}/fields.csv --cells {tmp}/cells.csv " + GRADING_ARGS: "|L3 ",
    "analyze-tables cells={tmp}/cells.csv " + GRADING_ARGS: "|L3 ",
    "harvest cells={tmp}/cells.csv --output {tmp}/out": "|cells ",
}


@pytest.mark.usefixtures("analyzer")
@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_cli_commands_run_and_print_summary(tmp_path, capsys, example_setup, command):
    (tmp_path / "fields.csv").write_text("field_id,table_name,column_name\n1,t,c\n")
    (tmp_path / "cells.csv").write_text("field_id,cell_text\n1,a@example.com\n")
    paths = {"examples": EXAMPLES, "tmp": tmp_path, "model": example_setup.model_dir}
    cli.main([arg.format(**paths) for arg in command.split()])
    assert COMMANDS[command] in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_exits_with_error_message_when_model_is_missing(tmp_path):
    with pytest.raises(SystemExit, match="Nothing has been published"):
        cli.main(
            [
                "predict",
                str(FIELDS),
                "--model",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
