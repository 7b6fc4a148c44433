"""Tests for model training, persistence and inference."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsieve.operators import bayes
from fieldsieve.operators.classification import classify
from fieldsieve.plans import training
from fieldsieve.sources.models import load_model, save_model
from fieldsieve.sources.versions import current_version
from tests.support import EXAMPLES, generate_random_texts, collect_rows, make_sheet


def make_texts_df(spark, texts, labels=None):
    rows = list(zip(range(len(texts)), texts, labels or texts))
    return spark.createDataFrame(
        rows, "field_id long, feature_text string, label string"
    )


def dense_probabilities(
    texts: list[str], labels: list[str], test_texts: list[str]
) -> np.ndarray:
    """Compute reference TF-IDF and Naive Bayes probabilities using dense NumPy matrices."""
    tokenized = [text.split() for text in texts + test_texts]
    term_counts = [
        Counter(tokens) + Counter(zip(tokens, tokens[1:])) for tokens in tokenized
    ]
    vocabulary = list(sum(term_counts[: len(texts)], Counter()))
    counts = np.array(
        [[doc_counts[term] for term in vocabulary] for doc_counts in term_counts]
    )
    idf = np.log((1 + len(texts)) / (1 + (counts[: len(texts)] > 0).sum(0))) + 1
    weights = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-30)
    class_mask = np.array(
        [[y == label for y in labels] for label in sorted(set(labels))]
    )
    smoothed_sums = class_mask @ weights[: len(texts)] + 0.05
    log_likelihoods = np.log(smoothed_sums / smoothed_sums.sum(1, keepdims=True))
    joint_probs = np.exp(weights[len(texts) :] @ log_likelihoods.T) * class_mask.mean(1)
    return joint_probs / joint_probs.sum(1, keepdims=True)


@pytest.mark.parametrize(
    ("label_count", "broadcast_bytes"),
    [(1, 1 << 20), (150, 1 << 20), (4, 8000), (4, 0)],
)
def test_probabilities_match_dense_reference_before_and_after_saving(
    spark, tmp_path, limit_broadcasts, label_count, broadcast_bytes
):
    limit_broadcasts(broadcast_bytes)
    texts = generate_random_texts([f"w{n} " for n in range(25)], 340, 12)
    train_texts = texts[:300]
    test_texts = [*texts[300:], "never seen", "", "w1 w2 " * 50_000]
    label_names = [f"{'éZ𠀾Ｚ'[n % 4]}{n}" for n in range(label_count)]
    labels = [label_names[n * n % 307 % label_count] for n in range(300)]
    fitted_model = bayes.fit(make_texts_df(spark, train_texts, labels))
    save_model(fitted_model, str(tmp_path))
    expected = (
        np.rint(dense_probabilities(train_texts, labels, test_texts) * bayes.MILLION)
        / bayes.MILLION
    )
    for model in (fitted_model, load_model(spark, str(tmp_path))):
        assert (model.terms.rare is None) == (broadcast_bytes > 8000)
        assert model.terms.common.value.nbytes <= broadcast_bytes
        rows = bayes.predict_probabilities(
            make_texts_df(spark, test_texts), model, ["field_id"]
        ).collect()
        assert [row.probability for row in sorted(rows)] == expected.ravel().tolist()


def test_ties_are_broken_by_label_code_point_order(spark):
    model = bayes.fit(make_texts_df(spark, ["same"] * 4, ["b", "é", "B", "a"]))
    (row,) = collect_rows(classify(make_texts_df(spark, ["same"]), model))
    assert [tuple(candidate.values()) for candidate in row["candidates"]] == [
        (x, 0.25) for x in "Bab"
    ]
    assert (row["label_id"], row["need_review"]) == ("B", True)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rows_with_duplicate_ids_are_scored_independently(
    spark, limit_broadcasts, broadcast_bytes
):
    limit_broadcasts(broadcast_bytes)
    texts_df = make_texts_df(spark, ["aa", "bb", "aa"]).withColumn("field_id", F.lit(1))
    classified_df = classify(texts_df, bayes.fit(texts_df)).select("label", "label_id")
    assert sorted(classified_df.collect()) == [("aa", "aa"), ("aa", "aa"), ("bb", "bb")]


def test_training_requires_labeled_examples(spark):
    with pytest.raises(ValueError, match="no labelled examples"):
        bayes.fit(make_texts_df(spark, []))
    with pytest.raises(ValueError, match="needs a label"):
        bayes.fit(make_texts_df(spark, ["ab", "cd"], ["x", ""]))
    with pytest.raises(ValueError, match="no terms"):
        bayes.fit(make_texts_df(spark, ["a b"]))


def test_saved_model_is_reused_unless_retraining_is_requested(spark, tmp_path):
    def make_examples(*labels):
        rows = (
            {"table_name": "t", "column_name": "c", "label": label} for label in labels
        )
        return make_sheet(spark, *rows)

    model_dir = str(tmp_path)
    with pytest.raises(ValueError, match="no examples were given"):
        training.ensure_model(spark, model_dir)
    assert (
        training.ensure_model(
            spark, model_dir, make_examples("a", " ", None)
        ).example_count
        == 1
    )
    assert (
        spark.read.parquet(
            f"{current_version(spark, model_dir).path}/quarantine"
        ).count()
        == 2
    )
    assert training.ensure_model(spark, model_dir, make_examples("b")).labels == ["a"]
    with pytest.raises(ValueError, match="no labelled examples"):
        training.ensure_model(spark, model_dir, make_examples(""), retrain=True)
    assert load_model(spark, model_dir).labels == ["a"]
    assert training.ensure_model(
        spark, model_dir, make_examples("b"), retrain=True
    ).labels == ["b"]


def test_predictions_use_saved_settings_or_fall_back_to_defaults(spark, tmp_path):
    model_dir = f"{tmp_path}/model"
    fields_path = EXAMPLES / "fields.json"

    def get_candidate_counts(top_k: int = 0) -> set[int]:
        predictions = training.predict_categories(
            spark, fields_path, model_dir, f"{tmp_path}/out", top_k
        )
        assert {"evidence_features", "feature_text", "sample_profile"} < set(
            predictions.columns
        )
        return {len(row.top_candidates) for row in predictions.collect()}

    settings = bayes.ModelSettings(top_k=2)
    training.train_model(
        spark, EXAMPLES / "labelled_fields.csv", model_dir, settings=settings
    )
    assert (get_candidate_counts(), get_candidate_counts(99)) == ({2}, {7})

    manifest = json.loads((tmp_path / "model/_versions/00000001.json").read_text())
    del manifest["details"]["settings"]
    (tmp_path / "model/_versions/00000002.json").write_text(json.dumps(manifest))
    assert load_model(spark, model_dir).settings == bayes.ModelSettings(
        review_threshold=0.6, top_k=3
    )
