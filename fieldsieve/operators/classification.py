"""Label prediction from each field's extracted features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.text import format_list
from fieldsieve.operators.bayes import MILLION, Model
from fieldsieve.operators.boosts import BoostScorer, boost_search_columns
from fieldsieve.operators.scale import add_optimizer_barrier
from fieldsieve.sources.sheets import LabelCatalog

_RANKING_SCHEMA = (
    "candidates array<struct<label_id:string,probability:double>>, "
    "best_share double, plain_label string"
)


def classify(
    features: DataFrame,
    model: Model,
    labels: LabelCatalog | None = None,
    top_k: int = 0,
    entries: str | None = None,
) -> DataFrame:
    """Predict a label for each field, applying boosts if a label catalogue is given.

    Adds `label_id`, `category`, `classification_confidence`, `need_review`, `candidates` (the top
    labels and their probabilities) and `plain_label` (the prediction without boosts).

    With boosts, each field's scores are renormalized into probabilities, and labels unknown to
    the model are ignored. A `top_k` of 0 uses the model's default.

    If `tfidf.with_rare_term_entries` ran for several models, `entries` names this model's column.
    """
    if top_k < 0:
        raise ValueError("top_k must not be negative")
    boost_scorer = BoostScorer(labels, model.labels) if labels else None
    if entries is None:
        enriched = model.terms.with_rare_entries(features)
    else:
        enriched = features.withColumn("rare_entries", F.col(entries))
    top_k = top_k or model.settings.top_k
    ranked = enriched.withColumn("_ranking", _rank_labels(model, boost_scorer, top_k))
    ranking = F.col("_ranking")
    top_candidate = ranking.candidates[0]
    prediction_cols = {
        "label_id": top_candidate.label_id,
        "category": top_candidate.label_id,
        "classification_confidence": top_candidate.probability,
        "need_review": ranking.best_share < model.settings.review_threshold,
        "candidates": ranking.candidates,
        "plain_label": ranking.plain_label,
    }
    classified = (
        add_optimizer_barrier(ranked, "_ranking")
        .withColumns(prediction_cols)
        .drop("_ranking", "rare_entries")
    )
    if labels is None:
        return classified
    joined = labels.with_definition(classified, "label_id", "_label")
    return joined.withColumn(
        "category", F.coalesce("_label.category", "label_id")
    ).drop("_label")


def _rank_labels(model: Model, boost_scorer: BoostScorer | None, top_k: int) -> Column:
    """Rank each field's labels, breaking ties by label order. The UDF returns only the top k."""
    scorer = model.scorer()
    label_names = pa.array(model.labels)

    @F.arrow_udf(_RANKING_SCHEMA)
    def rank_labels(
        texts: pa.Array, rare_entries: pa.Array, *search_cols: pa.Array
    ) -> pa.Array:
        ranked = [
            rank_chunk(base_scores, [column[rows] for column in search_cols])
            for rows, base_scores in scorer.millionths(texts, rare_entries)
        ]
        return pa.concat_arrays(ranked)

    def rank_chunk(base_scores: np.ndarray, search_cols: list[pa.Array]) -> pa.Array:
        scores, totals = base_scores, MILLION
        if boost_scorer:
            scores = base_scores + boost_scorer.tenths(*search_cols) * (MILLION // 10)
            totals = scores.sum(axis=1, keepdims=True)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        # Scale before dividing so that halfway values stay exact and round to even.
        probabilities = np.rint(top_scores * 10_000 / totals) / 10_000
        candidates = _to_struct_array(
            label_id=label_names.take(top_indices.ravel()),
            probability=probabilities.ravel(),
        )
        return _to_struct_array(
            candidates=pa.ListArray.from_arrays(
                np.arange(len(top_indices) + 1) * top_indices.shape[1], candidates
            ),
            best_share=(top_scores / totals)[:, 0],
            plain_label=label_names.take(base_scores.argmax(axis=1)),
        )

    return rank_labels(
        "feature_text",
        "rare_entries",
        *(boost_search_columns() if boost_scorer else []),
    )


def _to_struct_array(**struct_fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(struct_fields).to_struct_array()


def predict_labels(examples: DataFrame, model: Model) -> DataFrame:
    """Return the `expected_label` and unboosted `predicted_label` for featurized examples."""
    classified = classify(examples.select("label", "feature_text"), model, top_k=1)
    return classified.select(
        F.col("label").alias("expected_label"),
        F.col("label_id").alias("predicted_label"),
    )


def candidate_columns() -> list[Column]:
    """Split `candidates` into parallel arrays of labels and probabilities."""
    return [
        F.col("candidates.label_id").alias("candidate_labels"),
        F.col("candidates.probability").alias("candidate_probabilities"),
    ]


def format_candidates() -> Column:
    """Format `candidates` as a report string, such as `email:0.9100 | password:0.0500`."""

    def format_candidate(candidate: Column) -> Column:
        return F.concat_ws(
            ":", candidate.label_id, candidate.probability.cast("decimal(5,4)")
        )

    return format_list(F.transform("candidates", format_candidate))
