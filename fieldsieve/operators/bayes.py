"""Multinomial Naive Bayes over TF-IDF weights.

Training runs two aggregations by term and stores the resulting table as the model. Only a few
statistics per label are held outside Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal
from fieldsieve.functions.terms import TermMatrix, split_batches, text_slices
from fieldsieve.operators.scale import estimate_row_bytes
from fieldsieve.operators.tfidf import (
    Vocabulary,
    lookup_term_entries,
    compute_idf,
    inverse_document_frequencies,
    numbered_texts,
    term_sort_keys,
)
from fieldsieve.session import store

SCORE_BATCH_SIZE = 1 << 15
# A term's lifts are faster to add as a dense row once it reaches this fraction and count of labels.
DENSITY_THRESHOLD = 1 / 16
MAX_DENSE_LABELS = 8
# Probabilities are stored as integer millionths so that downstream sums and ties are exact.
MILLION = 1_000_000

# Sparse layout: each term stores indices and weights only for the labels it occurred with.
VOCABULARY_SCHEMA = "term string, example_count bigint, idf double, label_nos array<int>, weight_sums array<double>"


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing parameter and default prediction settings."""

    smoothing: float = 0.05
    review_threshold: float = 0.6
    top_k: int = 3


@dataclass(frozen=True)
class LabelStats:
    """Per-label model statistics, excluding term weights."""

    label: str
    example_count: int
    log_prior: float
    unseen_log_likelihood: float


@dataclass(frozen=True)
class Scorer:
    """The model state that executors need for scoring."""

    common_terms: Broadcast[pa.Table]
    classes: list[LabelStats]
    smoothing: float

    def millionths(
        self, texts: pa.Array, rare_entries: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield probabilities in millionths, with one row per text and one column per label.

        Rows are yielded in chunks to keep the matrix small regardless of the number of labels.
        """
        for chunk in text_slices(texts, rare_entries):
            for rows, scores in self._log_scores(
                TermMatrix.of(texts[chunk]), rare_entries[chunk]
            ):
                # Subtract the maximum score to keep exp() from underflowing on long texts.
                exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                scaled_probs = np.rint(
                    exp_scores / exp_scores.sum(axis=1, keepdims=True) * MILLION
                )
                offset = chunk.start + rows.start
                yield slice(offset, offset + len(scores)), scaled_probs.astype(np.int64)

    def _log_scores(
        self, matrix: TermMatrix, rare_entries: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Score every term as unseen, then add log-likelihood lifts for observed term-label pairs.

        Frequent terms occur with more labels as the training set grows, so their lifts are stored
        as dense rows. Each text is multiplied separately to keep its sums independent of the batch.
        """
        entries = lookup_term_entries(matrix, self.common_terms.value, rare_entries)
        weights = matrix.weights(entries["idf"])
        weight_totals = matrix.sum_by_text(weights)
        label_nos = pc.list_flatten(entries["label_nos"]).to_numpy()
        lifts = np.log1p(
            pc.list_flatten(entries["weight_sums"]).to_numpy() / self.smoothing
        )
        pair_counts = pc.list_value_length(entries["label_nos"]).fill_null(0).to_numpy()
        pair_ends = np.cumsum(pair_counts)
        log_priors, unseen_log_probs = np.array(
            [(c.log_prior, c.unseen_log_likelihood) for c in self.classes]
        ).T

        def sum_lifts(
            term_nos: np.ndarray,
            term_weights: np.ndarray,
            row_nos: np.ndarray,
            row_count: int,
        ):
            counts = pair_counts[term_nos]
            pair_indices = np.arange(counts.sum()) + np.repeat(
                pair_ends[term_nos] - counts.cumsum(), counts
            )
            flat_indices = (
                np.repeat(row_nos * len(log_priors), counts) + label_nos[pair_indices]
            )
            weighted_lifts = np.repeat(term_weights, counts) * lifts[pair_indices]
            return np.bincount(
                flat_indices, weighted_lifts, row_count * len(log_priors)
            ).reshape(row_count, len(log_priors))

        is_dense = pair_counts >= max(
            DENSITY_THRESHOLD * len(log_priors), MAX_DENSE_LABELS
        )
        dense_terms = np.flatnonzero(is_dense)
        dense_no = np.cumsum(is_dense) - 1
        dense_lifts = sum_lifts(
            dense_terms,
            np.ones(len(dense_terms)),
            dense_no[dense_terms],
            len(dense_terms),
        )

        chunk_size = max(SCORE_BATCH_SIZE // len(self.classes), 1)
        for start in range(0, matrix.text_count, chunk_size):
            rows = slice(start, start + chunk_size)
            cells = np.arange(*np.searchsorted(matrix.text_no, [rows.start, rows.stop]))
            dense_mask = is_dense[matrix.term_no[cells]]
            sparse_cells = cells[~dense_mask]
            dense_cells = cells[dense_mask]
            scores = log_priors + np.outer(weight_totals[rows], unseen_log_probs)
            sparse_rows = matrix.text_no[sparse_cells] - start
            scores += sum_lifts(
                matrix.term_no[sparse_cells],
                weights[sparse_cells],
                sparse_rows,
                len(scores),
            )

            row_offsets = np.searchsorted(
                matrix.text_no[dense_cells] - start, np.arange(len(scores) + 1)
            )
            dense_weights = weights[dense_cells]
            dense_indices = dense_no[matrix.term_no[dense_cells]]
            for row_scores, (low, high) in zip(scores, pairwise(row_offsets.tolist())):
                row_scores += dense_weights[low:high] @ dense_lifts.take(
                    dense_indices[low:high], axis=0
                )
            yield rows, scores


@dataclass(frozen=True)
class Model:
    """A trained classifier whose `classes` are indexed in code-point order of their labels.

    If training comments were segmented with a `dictionary`, inference must use the same one.
    """

    vocabulary: DataFrame
    vocabulary_size: int
    vocabulary_bytes: int
    classes: list[LabelStats]
    settings: ModelSettings
    dictionary: DataFrame | None = None

    @property
    def labels(self) -> list[str]:
        return [stats.label for stats in self.classes]

    @property
    def example_count(self) -> int:
        return sum(stats.example_count for stats in self.classes)

    @cached_property
    def terms(self) -> Vocabulary:
        """The vocabulary prepared for scoring, cached so that it is broadcast only once."""
        return Vocabulary.split(self.vocabulary, self.vocabulary_bytes)

    def scorer(self) -> Scorer:
        return Scorer(self.terms.common, self.classes, self.settings.smoothing)


def fit(examples: DataFrame, settings: ModelSettings = ModelSettings()) -> Model:
    """Train on rows with a `feature_text` and a non-empty `label`."""
    examples = numbered_texts(examples.select("label", "feature_text"))
    label_counts = count_labels(examples)
    if not label_counts:
        raise ValueError("There are no labelled examples to train on")
    if not all(label_counts):
        raise ValueError("Every training example needs a label")
    labels = sorted(label_counts)
    example_count = sum(label_counts.values())

    vocabulary = store(
        _aggregate_term_weights(examples, example_count, labels), "vocabulary"
    )
    vocabulary_size, vocabulary_bytes, weight_totals = _compute_vocabulary_stats(
        vocabulary
    )
    if vocabulary_size == 0:
        raise ValueError("The training examples hold no terms")

    def build_label_stats(label_no: int, label: str) -> LabelStats:
        smoothed_total = (
            weight_totals.get(label_no, 0.0) + settings.smoothing * vocabulary_size
        )
        return LabelStats(
            label=label,
            example_count=label_counts[label],
            log_prior=math.log(label_counts[label] / example_count),
            unseen_log_likelihood=math.log(settings.smoothing / smoothed_total),
        )

    classes = [build_label_stats(*indexed_label) for indexed_label in enumerate(labels)]
    return Model(vocabulary, vocabulary_size, vocabulary_bytes, classes, settings)


def count_labels(examples: DataFrame) -> dict[str, int]:
    """Collect the row count per `label`. Every task needs this much per-label state anyway."""
    return dict(examples.groupBy("label").count().collect())


def _aggregate_term_weights(
    examples: DataFrame, example_count: int, labels: list[str]
) -> DataFrame:
    """Sum TF-IDF weights by term and label, pre-aggregating each batch before the shuffle.

    The lookup holds only terms shared by several examples. Others have a document frequency of 1.
    """
    shared_terms = inverse_document_frequencies(examples, example_count).filter(
        "example_count > 1"
    )
    vocabulary = Vocabulary.split(store(shared_terms.drop("idf"), "shared-terms"))
    common_terms = vocabulary.common

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = TermMatrix.of(batch["feature_text"])
            vocab_entries = lookup_term_entries(
                matrix, common_terms.value, batch["rare_entries"]
            )
            doc_freqs = vocab_entries["example_count"].fill_null(1).to_numpy()
            weights = matrix.weights(
                pa.chunked_array([compute_idf(doc_freqs, example_count)])
            )
            label_no = pc.index_in(batch["label"], pa.array(labels)).to_numpy()[
                matrix.text_no
            ]
            entries = pa.record_batch(
                {"term": matrix.terms, "example_count": doc_freqs}
            )
            yield _with_weight_sums(entries, matrix.term_no, label_no, weights)

    schema = "term string, example_count bigint, label_nos array<int>, weight_sums array<double>"
    idf = compute_idf(F.col("example_count"), example_count).alias("idf")
    return (
        vocabulary.join_rare(examples, examples, "rare_entries")
        .mapInArrow(aggregate_batches, schema)
        .repartition("term")
        .sortWithinPartitions(*term_sort_keys("term"))
        .mapInArrow(_merge_consecutive_terms, schema)
        .select("term", "example_count", idf, "label_nos", "weight_sums")
    )


def _with_weight_sums(
    entries: pa.RecordBatch,
    term_no: np.ndarray,
    label_no: np.ndarray,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Append `label_nos` and per-label `weight_sums` to `entries` (one row per term index)."""
    label_count = label_no.max(initial=0) + 1
    pair_keys, pair_no = np.unique(
        term_no * label_count + label_no, return_inverse=True
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(entries) + 1) * label_count)
    label_nos = pa.ListArray.from_arrays(
        offsets, (pair_keys % label_count).astype(np.int32)
    )
    weight_sums = pa.ListArray.from_arrays(
        offsets, np.bincount(pair_no, weights).astype(float)
    )
    return entries.append_column("label_nos", label_nos).append_column(
        "weight_sums", weight_sums
    )


def _merge_consecutive_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same term, including across batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        terms, label_nos = rows["term"], rows["label_nos"]
        is_group_start = np.append(True, pc.not_equal(terms[1:], terms[:-1]))
        merged = _with_weight_sums(
            rows.select(["term", "example_count"]).filter(is_group_start),
            (is_group_start.cumsum() - 1)[label_nos.value_parent_indices().to_numpy()],
            label_nos.flatten().to_numpy(),
            rows["weight_sums"].flatten().to_numpy(),
        ).cast(batch.schema)
        yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _compute_vocabulary_stats(
    vocabulary: DataFrame,
) -> tuple[int, int, dict[int, float]]:
    """Return the term count, estimated size in bytes and total weight per label index."""
    # Count and size each term only on its first label, so that one pass computes all three.
    is_first_label = F.col("pos") == 0
    totals = (
        _explode_by_label(
            vocabulary.withColumn("bytes", estimate_row_bytes(vocabulary))
        )
        .groupBy("label_no")
        .agg(
            F.count_if(is_first_label).alias("terms"),
            F.sum(F.when(is_first_label, F.col("bytes")).otherwise(0)).alias("bytes"),
            F.sum("weight_sum").alias("weight"),
        )
        .collect()
    )
    weights = {row.label_no: row.weight for row in totals}
    return sum(row.terms for row in totals), sum(row.bytes for row in totals), weights


def _explode_by_label(vocabulary: DataFrame) -> DataFrame:
    """Explode to one row per observed term-label pair, adding `label_no` and `weight_sum`."""
    pairs = vocabulary.select("*", F.posexplode("label_nos").alias("pos", "label_no"))
    return pairs.withColumn("weight_sum", F.col("weight_sums")[F.col("pos")])


def _lookup_label_stats(model: Model) -> Column:
    """Look up the `LabelStats` for each row's `label_no`."""
    struct_fields = "label:string,example_count:bigint,log_prior:double,unseen_log_likelihood:double"
    classes = array_literal(
        [asdict(stats) for stats in model.classes], f"struct<{struct_fields}>"
    )
    return classes[F.col("label_no")]


def predict_probabilities(
    texts: DataFrame, model: Model, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per text and label, with the label's `probability` given `feature_text`."""
    scorer = model.scorer()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, scaled_probs in scorer.millionths(
                batch["feature_text"], batch["rare_entries"]
            ):
                scores = pa.array(list(scaled_probs))
                yield batch.select(passthrough_cols)[rows].append_column(
                    "scores", scores
                )

    schema = f"{texts.select(*passthrough_cols).schema.toNullable().toDDL()}, scores array<bigint>"
    enriched = model.terms.with_rare_entries(
        texts.select(*passthrough_cols, "feature_text")
    )
    exploded_scores = F.posexplode("scores").alias("label_no", "millionths")
    scored = enriched.mapInArrow(score_batches, schema).select(
        *passthrough_cols, exploded_scores
    )
    return scored.select(
        *passthrough_cols,
        _lookup_label_stats(model).label.alias("label"),
        (F.col("millionths") / MILLION).alias("probability"),
    )


def get_term_weights(model: Model) -> DataFrame:
    """Return the model's weights with one row per observed term-label pair."""
    term_total = F.aggregate(
        "weight_sums", F.lit(0.0), lambda acc, weight: acc + weight
    )
    label_stats = _lookup_label_stats(model)
    weight_sum = F.col("weight_sum")
    lift = F.log1p(weight_sum / model.settings.smoothing)
    return _explode_by_label(
        model.vocabulary.withColumn("term_total", term_total)
    ).select(
        label_stats.label.alias("label"),
        "term",
        "weight_sum",
        (label_stats.unseen_log_likelihood + lift).alias("log_likelihood"),
        label_stats.log_prior.alias("log_prior"),
        (weight_sum / F.col("term_total")).alias("label_share"),
    )


def summarize_labels(model: Model) -> DataFrame:
    """Return one row per label with its training statistics and the model's settings."""
    label_totals = (
        _explode_by_label(model.vocabulary)
        .groupBy("label_no")
        .agg(
            F.count("*").alias("term_count"), F.sum("weight_sum").alias("weight_total")
        )
    )
    return label_totals.withColumn("class", _lookup_label_stats(model)).select(
        "class.label",
        "class.example_count",
        "class.log_prior",
        "term_count",
        "weight_total",
        "class.unseen_log_likelihood",
        F.lit(model.vocabulary_size).cast("long").alias("vocabulary_size"),
        F.lit(model.settings.review_threshold).alias("review_threshold"),
        F.lit(model.settings.top_k).alias("top_k"),
    )


def get_top_terms(model: Model, count: int = 20) -> DataFrame:
    """Return each label's top terms by weight, rounded so floating-point noise cannot break ties.

    The small set of frequent terms is ranked first to find a cutoff at rank `count`. Terms below
    the cutoff cannot qualify, so they are filtered out before the sort.
    """
    rounded_weight = F.rint(F.col("weight_sum") * MILLION)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(rounded_weight.desc(), "term")
    )
    pruned_model = replace(
        model, vocabulary=model.vocabulary.filter(F.col("example_count") >= count)
    )
    cutoff_terms = (
        get_term_weights(pruned_model)
        .withColumn("term_rank", rank)
        .filter(F.col("term_rank") == count)
    )
    cutoffs = F.broadcast(cutoff_terms.select("label", rounded_weight.alias("floor")))
    weights = get_term_weights(model).join(cutoffs, "label", "left")
    ranked = weights.filter(rounded_weight >= F.coalesce("floor", F.lit(0))).withColumn(
        "term_rank", rank
    )
    return ranked.filter(F.col("term_rank") <= count).select(
        "label", "term_rank", "term", "weight_sum", "log_likelihood", "label_share"
    )
