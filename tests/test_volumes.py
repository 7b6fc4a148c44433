"""Tests for job storage size, shuffle volume and peak memory use. All rows are synthetic."""

from __future__ import annotations

import gzip
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldsieve.functions.terms import TermMatrix, split_batches
from fieldsieve.operators import bayes, tfidf, warehouse
from fieldsieve.operators.analysis import VERDICT_COLUMNS
from fieldsieve.operators.classification import classify
from fieldsieve.plans import catalog
from fieldsieve.plans.analysis import analyze_catalog
from fieldsieve.plans.retraining import preview_retraining
from fieldsieve.session import overridden
from fieldsieve.sources import reports
from fieldsieve.sources.inputs import read_source
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_physical_plan,
    make_records,
    collect_rows,
    make_table,
)


@pytest.fixture
def examples(spark):
    """Return labeled texts with terms that occur in all, half, three or just one of the rows."""
    text_expr = (
        "concat('shared kind', id % 2, ' group', id % 100, ' own', id) AS feature_text"
    )
    return spark.range(300, numPartitions=2).selectExpr(
        "id", "concat('l', id % 2) AS label", text_expr
    )


def test_rare_term_join_prunes_unused_columns(examples, limit_broadcasts):
    wide_df = examples.withColumn("ballast", F.sha2("feature_text", 512))
    expected = collect_rows(
        classify(wide_df, bayes.fit(examples)).select("id", "candidates")
    )
    limit_broadcasts(3000)
    joined_df = classify(wide_df, bayes.fit(examples)).select("id", "candidates")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert "ballast" not in get_physical_plan(joined_df)
    assert_same_rows(collect_rows(joined_df), expected)


def test_training_skips_lookup_for_single_example_terms(examples, monkeypatch):
    lookup_dfs = []
    original_split = tfidf.Vocabulary.split
    monkeypatch.setattr(
        tfidf.Vocabulary,
        "split",
        lambda df: lookup_dfs.append(df) or original_split(df),
    )
    vocabulary_df = bayes.fit(examples).vocabulary.select(
        "term", "example_count", "idf"
    )
    assert lookup_dfs[0].agg(F.min("example_count")).first()[0] == 3
    expected_df = tfidf.inverse_document_frequencies(examples, 300)
    assert_same_rows(collect_rows(vocabulary_df), collect_rows(expected_df))


def test_large_batch_is_scored_in_chunks_with_same_result(examples, monkeypatch):
    scorer = bayes.fit(examples).scorer()
    texts = ["kind0", "kind1 own7", None]
    ((_, baseline_scores),) = scorer.millionths(pa.array(texts), pa.nulls(3))
    chunk_sizes, build_matrix = [], TermMatrix.of
    monkeypatch.setattr(
        TermMatrix,
        "of",
        lambda chunk: chunk_sizes.append(len(chunk)) or build_matrix(chunk),
    )
    scores = np.zeros((9999, 2), np.int64)
    for rows, chunk_scores in scorer.millionths(pa.array(texts * 3333), pa.nulls(9999)):
        scores[rows] += chunk_scores
    assert max(chunk_sizes) <= 2500
    assert (scores == np.tile(baseline_scores, (3333, 1))).all()


def test_executor_workers_share_broadcast_limit(examples, limit_broadcasts):
    model = bayes.fit(examples)
    limit_broadcasts(model.vocabulary_bytes)
    assert 0 < model.terms.common.value.nbytes <= model.vocabulary_bytes / 4


def test_terms_with_many_labels_are_not_expanded_per_text(examples, monkeypatch):
    model = bayes.fit(examples.withColumn("label", (F.col("id") % 50).cast("string")))
    texts = pa.array([f"shared kind{n % 2} own{n} unknown" for n in range(200)] + [""])
    vocabulary = {row["term"]: row for row in collect_rows(model.vocabulary)}
    scorer = model.scorer()
    input_sizes = []
    original_bincount = np.bincount

    def bincount_spy(indices, *args, **kwargs):
        input_sizes.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(np, "bincount", bincount_spy)
        scores = np.vstack(
            [chunk for _, chunk in scorer.millionths(texts, pa.nulls(len(texts)))]
        )
    assert sum(input_sizes) < len(texts) * len(model.classes)

    for terms, actual in zip(TermMatrix.of(texts).lists().to_pylist(), scores):
        entries = [
            vocabulary[item["term"]] for item in terms if item["term"] in vocabulary
        ]
        l2_norm = np.linalg.norm([entry["idf"] for entry in entries])
        log_scores = np.array([label.log_prior for label in model.classes])
        for entry in entries:
            log_likelihoods = np.array(
                [label.unseen_log_likelihood for label in model.classes]
            )
            log_likelihoods[entry["label_nos"]] += np.log1p(
                np.array(entry["weight_sums"]) / 0.05
            )
            log_scores += entry["idf"] / l2_norm * log_likelihoods
        assert (
            actual.tolist()
            == np.rint(np.exp(log_scores) / np.exp(log_scores).sum() * 1e6).tolist()
        )


def test_json_reports_are_compressed_and_readable_as_input(spark, examples, tmp_path):
    assert_same_rows(
        collect_rows(reports.write_json(examples, f"{tmp_path}/small")),
        collect_rows(examples),
    )
    with overridden(spark, {"spark.fieldsieve.compressReports": "false"}):
        reports.write_json(examples, f"{tmp_path}/plain")
    compressed_bytes, uncompressed_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{name}/part*"))
        for name in ("small", "plain")
    )
    assert compressed_bytes < uncompressed_bytes / 4
    assert read_source(spark, tmp_path / "small").count() == 300


def test_flat_report_over_spreadsheet_row_limit_is_gzipped_with_same_content(
    spark, example_setup, tmp_path, monkeypatch
):
    fields_df = make_records(
        spark, {"column_name": "电话"}, {"column_comment": 'a,"b"\n'}
    ).coalesce(1)
    for max_rows in (2, 1):
        monkeypatch.setattr(reports, "SPREADSHEET_ROWS", max_rows)
        analyze_catalog(
            spark, fields_df, example_setup, str(tmp_path), byte_order_mark=True
        )
    (csv_path,), (gzip_path,) = tmp_path.glob("*/flat/*.csv"), tmp_path.glob(
        "*/flat/*.csv.gz"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()


def test_advisor_replies_are_merged_without_checkpoint(
    spark, example_setup, tmp_path, monkeypatch
):
    analyzer = example_setup.load(spark)
    fields_df = make_records(spark, {"column_name": "title"})
    reply = {
        "field_id": 1,
        "received_at": make_timestamp(1),
        "reply_text": '{"level": "L4"}',
    }
    replies_df = make_table(spark, "advisor_replies", [reply])
    monkeypatch.setattr(type(example_setup), "load", lambda *_: analyzer)
    monkeypatch.setattr(
        type(fields_df), "checkpoint", lambda *_: pytest.fail("a checkpoint")
    )
    merged_df = analyze_catalog(
        spark, fields_df, example_setup, str(tmp_path), "llm", replies_df
    )
    assert merged_df.select("reply_id", "level").collect() == [(1, "L4")]


def test_two_models_share_single_text_shuffle(examples, limit_broadcasts):
    models = {
        "first": bayes.fit(examples),
        "second": bayes.fit(examples.filter("id < 150")),
    }
    limit_broadcasts(3000)
    joined_df = tfidf.with_rare_term_entries(
        examples, **{name: model.terms for name, model in models.items()}
    )
    assert get_physical_plan(joined_df).count("ReadSchema: struct<id:") == 1
    for name, model in models.items():
        actual_df, expected_df = classify(joined_df, model, entries=name), classify(
            examples, model
        )
        assert_same_rows(
            *(
                collect_rows(df.select("id", "candidates"))
                for df in (actual_df, expected_df)
            )
        )


def test_model_comparison_extracts_features_once(spark, example_setup, tmp_path):
    fields_df = spark.range(3).selectExpr(
        "id AS field_id", "'t' AS table_name", "hex(id) column_name"
    )
    changes_df = preview_retraining(
        spark, fields_df, example_setup, example_setup.examples, str(tmp_path)
    )
    assert get_physical_plan(changes_df).count("mask(") == 1
    assert changes_df.isEmpty()


def test_catalog_shuffle_partitions_scale_with_cell_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "publish_table", lambda df, _: get_physical_plan(df))
    for num_tasks in (20, 200):
        tables = {"numbers": spark.range(num_tasks * warehouse.CELLS_PER_TASK - 1)}
        plan = catalog.build_catalog(spark, tables, str(tmp_path))
        assert f", {num_tasks}), ENSURE_REQUIREMENTS" in plan


def test_long_texts_are_scored_in_size_limited_chunks(examples, monkeypatch):
    scorer = bayes.fit(examples).scorer()
    texts = ["kind0 " * 2000, "kind1 own7", None]
    ((_, baseline_scores),) = scorer.millionths(pa.array(texts), pa.nulls(3))
    chunk_bytes, build_matrix = [], TermMatrix.of
    monkeypatch.setattr(
        TermMatrix,
        "of",
        lambda chunk: chunk_bytes.append(chunk.nbytes) or build_matrix(chunk),
    )
    score_chunks = [
        chunk for _, chunk in scorer.millionths(pa.array(texts * 500), pa.nulls(1500))
    ]
    assert max(chunk_bytes) <= 2 << 20
    assert (np.vstack(score_chunks) == np.tile(baseline_scores, (500, 1))).all()


def test_split_batches_limits_chunk_size_and_preserves_rows():
    entries = [[{"term": "rare" * 100, "weight_sums": [0.5] * 30}] * 10] * 1000
    batch = pa.record_batch(
        {"text": ["short"] * 999 + ["x" * (3 << 20)], "entries": entries}
    )
    chunks = list(split_batches([batch]))
    assert all(chunk.nbytes <= 2 << 20 or len(chunk) == 1 for chunk in chunks)
    assert len(chunks) < 20
    assert pa.concat_batches(chunks) == batch


def test_rare_term_lookups_are_deduplicated_per_batch(examples, limit_broadcasts):
    model = bayes.fit(examples)
    limit_broadcasts(0)
    lookups_df = model.terms.uncommon_terms(
        examples.withColumn("_row", F.col("id")).coalesce(1)
    )
    assert lookups_df.count() == model.vocabulary_size
    assert dict(lookups_df.collect())["group7"] == [7, 107, 207]


def test_store_analysis_does_not_materialize_samples_or_profiles(
    spark, analyzer, tmp_path, limit_broadcasts, monkeypatch
):
    materialized_columns = []
    original_fn = tfidf.numbered_texts
    monkeypatch.setattr(
        tfidf,
        "numbered_texts",
        lambda df: materialized_columns.extend(df.columns) or original_fn(df),
    )
    limit_broadcasts(analyzer.model.vocabulary_bytes)
    fields_df = make_table(
        spark,
        "field_catalog",
        [{"column_name": "email", "listed_at": make_timestamp(1)}],
    )
    join_analyzer = replace(analyzer, model=replace(analyzer.model))
    catalog.store_analysis(spark, fields_df, join_analyzer, str(tmp_path))
    assert "feature_text" in materialized_columns
    assert not {"samples", "sample_value", "profile"} & set(materialized_columns)
    stored_df = catalog.read_current_fields(spark, str(tmp_path))
    expected_df = join_analyzer.analyze(make_records(spark, {"column_name": "email"}))
    assert_same_rows(
        *(collect_rows(df.select(*VERDICT_COLUMNS)) for df in (stored_df, expected_df))
    )


def test_weight_aggregation_uses_one_shuffle_and_is_independent_of_batch_size(
    spark, examples
):
    weights_df = bayes._aggregate_term_weights(
        tfidf.numbered_texts(examples), 300, ["l0", "l1"]
    )
    assert get_physical_plan(weights_df).count("Exchange") == 1
    expected = collect_rows(bayes.get_term_weights(bayes.fit(examples)))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            collect_rows(bayes.get_term_weights(bayes.fit(examples))), expected
        )


def test_consecutive_rows_for_same_term_are_summed_across_batches():
    def make_batch(*terms):
        label_nos = pa.array([[1, 0]] * len(terms), pa.list_(pa.int32()))
        weight_columns = {
            "label_nos": label_nos,
            "weight_sums": [[1.0, 0.5]] * len(terms),
        }
        return pa.record_batch(
            {"term": list(terms), "example_count": [9] * len(terms), **weight_columns}
        )

    merged = pa.Table.from_batches(
        bayes._merge_consecutive_terms(
            [make_batch(*"ab"), make_batch("b"), make_batch(*"bbc")]
        )
    )
    assert merged["term"].to_pylist() == ["a", "b", "c"]
    assert merged["label_nos"].to_pylist() == [[0, 1]] * 3
    assert merged["weight_sums"].to_pylist() == [[0.5, 1.0], [2.0, 4.0], [0.5, 1.0]]


@pytest.mark.parametrize("count", [2, 3, 20])
def test_top_terms_match_full_sort(spark, examples, count):
    rare_label_df = spark.createDataFrame(
        [(300, "l2", "shared kind0 once"), (301, "l2", "alone")]
    )
    model = bayes.fit(examples.union(rare_label_df))
    weights = bayes.get_term_weights(model).collect()
    sorted_terms = sorted(
        (row.label, -round(row.weight_sum, 6), row.term) for row in weights
    )
    top_terms = sorted(bayes.get_top_terms(model, count).collect())
    for label in model.labels:
        expected = [
            term for term_label, _, term in sorted_terms if term_label == label
        ][:count]
        assert [row.term for row in top_terms if row.label == label] == expected
