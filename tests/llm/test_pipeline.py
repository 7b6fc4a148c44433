"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pytest

import corpus_pipeline
from fieldsieve.llm import latent
from fieldsieve.llm.tables import store
from tests.llm.support import generate_text, table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_TEXT = generate_text(-1.5, 40)
CLEAN_DOCS = [
    (n, generate_text(n, 400), "web" if n % 4 else f"small{n % 8}") for n in range(160)
]
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(200 + n, 300).replace(" ", "$$$ "), "web")
    for n in range(20)
]
EDGE_CASE_DOCS = [
    (300, CLEAN_DOCS[0][1], "web"),
    CLEAN_DOCS[1],
    (301, f"{generate_text(301, 30_000)} {BENCHMARK_TEXT}", "web"),
    (302, None, None),
    (303, "", "web"),
    (None, generate_text(304, 400), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n in range(83)] + [(200 + n, 0) for n in range(10)]
    tables = {
        "documents": table(spark, [], DOCS_SCHEMA),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = with_conflicting_columns(
        table(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS, DOCS_SCHEMA)
    )
    columns, removed = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = Counter(row[:3] for row in docs.collect())
        docs = store(stage(spark, docs, folder), name)
        after = Counter(row[:3] for row in docs.collect())
        assert after <= before
        assert docs.columns == columns + (
            ["shard", "slot"] if name == "sharding" else []
        )
        removed[name] = list((before - after).elements())

    assert sorted(removed["quality"]) == LOW_QUALITY_DOCS
    assert sorted(row[0] for row in removed["near_dedup"]) == [1, 300, 303]
    assert [row[0] for row in removed["decontamination"]] == [301]
    dropped_by_source = Counter(row[2] for row in removed["mixing"])
    # With 20-document sources in the mix, the weights allow sqrt(20 * 120) = 49 of the 120 web docs.
    assert dropped_by_source.pop("web") == pytest.approx(120 - 49, abs=4)
    # The other sources may each lose their last block, which contains the start of two documents.
    assert max(dropped_by_source.values(), default=0) <= 2
    assert removed["sharding"] == []


def test_decontamination_fits_on_all_texts_of_large_corpus(spark, folder, monkeypatch):
    row_counts = []
    original_multiply = latent._times_gram_matrix

    def spy_multiply(texts, *args):
        row_counts.append(texts.count())
        return original_multiply(texts, *args)

    monkeypatch.setattr(latent, "_times_gram_matrix", spy_multiply)
    docs = spark.range(250_000, numPartitions=3).selectExpr(
        "id AS doc_id", "hex(id) AS text"
    )
    contaminated_docs = table(spark, [(-1, BENCHMARK_TEXT)])
    assert (
        corpus_pipeline.drop_benchmark_leaks(
            spark, docs.union(contaminated_docs), folder
        ).count()
        == 250_000
    )
    assert set(row_counts) == {250_001}


def test_decontamination_bounds_driver_memory_and_destroys_broadcasts(
    spark, folder, monkeypatch
):
    sc, broadcasts = spark.sparkContext, []
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda v: broadcasts.append(original_broadcast(v)) or broadcasts[-1],
    )
    docs = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS doc_id", "hex(id) AS text"
    )
    settings = latent.LatentSettings()
    model_bytes = settings.terms * (settings.rank + latent.OVERSAMPLING) * 4
    # Warm up so that lazy imports do not count toward peak memory.
    latent.fit_latent_space(docs.limit(9), latent.LatentSettings(bucket_bits=8, rank=2))
    broadcasts.clear()
    tracemalloc.start()
    try:
        corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3.5 * model_bytes
    assert not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, folder):
    shards = corpus_pipeline.run(spark, folder)
    assert (shards.count(), shards.columns) == (
        0,
        ["doc_id", "text", "source", "shard", "slot"],
    )


def test_job_writes_eight_shards_without_duplicates(spark, data_root, tmp_path):
    corpus_pipeline.main([str(data_root / "sf0.001"), f"{tmp_path}/shards"])
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {row.shard for row in rows} == set(range(8))
    assert len({row.text for row in rows}) == len(rows) >= 100
