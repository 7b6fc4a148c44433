"""Tests for importance resampling, checked against reference n-gram counts and held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.quality import (
    ImportanceModel,
    ResamplingSettings,
    gumbel_top_k,
    resample_by_quality,
    compute_importance_weights,
)
from tests.llm.support import generate_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def ngrams(text: str) -> list:
    words = text.split()
    tokens = [
        "<echo>" if word in words[max(pos - 2, 0) : pos] else word
        for pos, word in enumerate(words)
    ]
    return [*tokens, *zip(["<start>", *tokens], tokens)]


def test_log_weights_equal_log_ratio_of_target_to_raw_model(spark):
    texts = ["a b c a", "b c d", "x x x y", "a d", "c b a d e f g"]
    settings = ResamplingSettings(smoothing=0.5, example_tokens=5)
    labels = table(spark, [(0, 1), (1, 1), (2, 0)], LABELS_SCHEMA)
    scores = resample_by_quality(
        table(spark, list(enumerate(texts))), labels, 0.6, settings
    ).scores

    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    target_counts = Counter(gram for text in texts[:2] for gram in ngrams(text))
    target_fraction = target_counts.total() / raw_counts.total()
    rows = scores.orderBy(F.desc("sampling_key")).collect()
    for row in rows:
        text = texts[row.doc_id]
        log_ratio = sum(
            math.log((target_counts[g] + 0.5) / (raw_counts[g] * target_fraction + 0.5))
            for g in ngrams(text)
        )
        assert row.log_weight == pytest.approx(
            log_ratio * min(5 / len(text.split()), 1)
        )
    assert [row.selected for row in rows] == [True] * 3 + [False] * 2


def test_samples_documents_in_proportion_to_weights(spark):
    settings = ResamplingSettings(bucket_bits=4)
    log_ratios = spark.sparkContext.broadcast(
        np.full(16, math.log(2))
    )  # 4x weight per token
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'word', '') AS text"
    )
    model = ImportanceModel(log_ratios, settings)
    selected_docs = gumbel_top_k(
        docs, model, compute_importance_weights(docs, model), 1200
    ).kept
    counts = dict(selected_docs.groupBy("text").count().collect())
    assert sum(counts.values()) == 1200
    assert counts["word"] / 1200 == pytest.approx(0.8, abs=0.04)


def test_selection_agrees_with_held_out_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = resample_by_quality(docs, labels.filter(~is_held_out)).scores
    held_out = scores.join(labels.filter(is_held_out), "doc_id").groupBy("quality")
    selection_rates = dict(held_out.agg(F.avg(F.col("selected").cast("int"))).collect())
    assert selection_rates[1] >= 0.97
    assert selection_rates[0] <= 0.2


def test_scores_edge_case_rows_and_leaves_selected_rows_unchanged(spark):
    spam_text = "BUY!! " * 200_000
    rows = [(n, generate_text(n, 60)) for n in range(30)] + [
        (None, None),
        (31, ""),
        (32, spam_text),
        (32, spam_text),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    labels = table(
        spark,
        [(n, 1) for n in range(20)] + [(None, 1), (32, None), (0, 1)],
        LABELS_SCHEMA,
    )
    sample = resample_by_quality(docs, labels, share=32 / 34)
    scores = sample.scores.collect()
    assert [row.doc_id for row in scores if not row.selected] == [32, 32]
    assert {row.log_weight for row in scores if row.doc_id in (None, 31)} == {0.0}
    assert sample.kept.collect() == docs.collect()[:32]


def test_empty_labels_retain_all_rows_and_empty_input_returns_no_rows(spark):
    empty_labels = table(spark, [], LABELS_SCHEMA)
    assert (
        resample_by_quality(
            table(spark, [(1, "a"), (2, None)]), empty_labels
        ).kept.count()
        == 2
    )
    assert resample_by_quality(table(spark, []), empty_labels).scores.count() == 0
