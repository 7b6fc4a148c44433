"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models, each a bag of hashed unigrams and bigrams, describe the target text and the
raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.llm.batches import (
    chunk_by_bytes,
    positions_within_groups,
    sum_over_rows,
)
from fieldsieve.llm.columns import bytes_of
from fieldsieve.llm.tables import store
from fieldsieve.llm.words import Tokens, hash_to_bucket, mix64, tokenize
from fieldsieve.operators.scale import get_rows_at_ranks

TEXT_START, ECHO = mix64(np.array([1, 2], np.uint64))
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for model fitting and sampling.

    bucket_bits: n-grams are hashed to 2 ** bucket_bits buckets, which fixes the model's size.
    max_target_docs: the target model is fitted on at most this many positively labelled ids, chosen
        by a seeded hash and broadcast. The raw model always counts every document.
    smoothing: pseudo-counts that pull the ratio of a rarely seen bucket towards 1.
    example_tokens: longer documents are scored on all their n-grams, then normalized to this token
        count. Otherwise length would dominate the ranking.
    """

    bucket_bits: int = 17
    max_target_docs: int = 200_000
    smoothing: float = 20.0
    example_tokens: int = 256
    seed: int = 42


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios of target text to raw text, one per n-gram bucket."""

    log_ratios: Broadcast[np.ndarray]
    settings: ResamplingSettings

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a text, or 0 if it has no tokens."""
        log_ratios = self.log_ratios
        settings = self.settings

        @F.arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = np.zeros(len(texts))
            for chunk in chunk_by_bytes(texts):
                tokens = tokenize(texts[chunk], keep_marks=True)
                counts = tokens.counts
                buckets = ngram_buckets(tokens, settings.bucket_bits)
                token_log_ratios = log_ratios.value[buckets].sum(axis=0)
                doc_indices = np.repeat(np.arange(len(counts)), counts)
                totals = np.bincount(doc_indices, token_log_ratios, len(counts))
                weights[chunk] = totals / np.maximum(
                    counts / settings.example_tokens, 1
                )
            return pa.array(weights)

        return compute_log_weights(bytes_of(text))

    def gumbel_noise(self) -> Column:
        """Return deterministic standard Gumbel noise derived from the seed, `doc_id` and `text`."""
        row_hash = F.xxhash64(F.lit(self.settings.seed), "doc_id", "text")
        return -F.log(-F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52))


@dataclass(frozen=True)
class ResampleResult:
    """The result of importance resampling.

    scores: `doc_id`, `log_weight`, `sampling_key` and `selected` for every input row.
    kept: the selected input rows, unchanged. Their weights are recomputed rather than joined from
        `scores`, to avoid shuffling the text.
    """

    scores: DataFrame
    kept: DataFrame


def ngram_buckets(tokens: Tokens, bits: int) -> np.ndarray:
    """Return a two-row array: each token's unigram bucket, and that of the bigram ending at it.

    A token equal to either of the previous two is replaced with a sentinel, so repetitive text
    produces the same features regardless of which word is repeated.
    """
    hashes = tokens.hashes
    positions = positions_within_groups(tokens.counts)
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat |= (hashes == np.roll(hashes, lag)) & (positions >= lag)
    unigrams = np.where(is_repeat, ECHO, hashes)
    previous = np.where(positions == 0, TEXT_START, np.roll(unigrams, 1))
    return hash_to_bucket(
        np.stack([unigrams, mix64(previous * np.uint64(3) + unigrams)]), bits
    )


def fit_importance_model(
    docs: DataFrame,
    target_ids: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> ImportanceModel:
    """Fit the model in one pass, counting n-grams in all `docs` and in the `target_ids` subset."""
    bits = settings.bucket_bits

    def count_ngrams(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        for chunk in chunk_by_bytes(batch["text"]):
            tokens = tokenize(batch["text"][chunk], keep_marks=True)
            class_offsets = np.repeat(
                is_target[chunk].astype(np.int64) << bits, tokens.counts
            )
            np.add.at(
                totals.ravel(), (ngram_buckets(tokens, bits) + class_offsets).ravel(), 1
            )

    targets = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_target_docs)
        .withColumn("is_target", F.lit(True))
    )
    texts = docs.select("doc_id", bytes_of("text").alias("text"))
    flagged = texts.join(F.broadcast(targets), "doc_id", "left")
    other_counts, target_counts = sum_over_rows(
        flagged, count_ngrams, (2, 1 << bits), np.int64
    )

    raw_counts = other_counts + target_counts
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + settings.smoothing) / (expected + settings.smoothing)
    )
    return ImportanceModel(
        docs.sparkSession.sparkContext.broadcast(log_ratios), settings
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Materialize the weights and return `doc_id`, `log_weight` and `sampling_key` for each row."""
    weights = docs.select(
        "doc_id",
        model.log_weight("text").alias("log_weight"),
        model.gumbel_noise().alias("noise"),
    )
    keyed = store(weights, "weights").withColumn(
        "sampling_key", F.expr("log_weight + noise")
    )
    return keyed.drop("noise")


def gumbel_top_k(
    docs: DataFrame, model: ImportanceModel, weights: DataFrame, k: int
) -> ResampleResult:
    """Select the top `k` documents by sampling key, using a range sort to find the exact cutoff."""
    cutoff = float("inf")
    if k:
        negated_keys = weights.select((-F.col("sampling_key")).alias("negated"))
        cutoff = -get_rows_at_ranks(negated_keys, [k])[k].negated
    return ResampleResult(
        scores=weights.withColumn("selected", F.col("sampling_key") >= cutoff),
        kept=docs.filter(model.log_weight("text") + model.gumbel_noise() >= cutoff),
    )


def estimate_good_documents(weights: DataFrame, label_gains: DataFrame) -> int:
    """Count the rows above the lowest weight threshold that best separates good and bad labels.

    `label_gains` holds the `gain` from dropping each labelled document. Gains are summed in integer
    log-weight bins, whose range is bounded by the example length.
    """
    weight_bin = F.ceil("log_weight")
    bins = sorted(
        weights.join(label_gains, "doc_id")
        .groupBy(weight_bin)
        .agg(F.sum("gain"))
        .collect()
    )
    num_dropped_bins = int(np.argmax(np.cumsum([0, *(gain for _, gain in bins)])))
    if num_dropped_bins in (0, len(bins)):
        return weights.count()
    return weights.filter(weight_bin > bins[num_dropped_bins - 1][0]).count()


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> ResampleResult:
    """Sample a fraction `share` of `docs` by similarity to those with a `quality` of 1 in `labels`.

    The sample size defaults to `estimate_good_documents`, which keeps every document unless there
    are both good and bad labels and the weights separate them.

    Null or empty text has log weight 0, and long text is not truncated. Labels containing a null
    are ignored, and documents without an id count as unlabelled. Rows tied at the cutoff, such as
    duplicates, are all kept. Empty input returns no rows. Extra columns, whatever their names,
    pass through to `kept` unchanged and are omitted from `scores`.
    """
    if share is not None and not 0 <= share <= 1:
        raise ValueError("The share to keep must be between 0 and 1")
    valid_labels = (
        labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
        .dropna()
        .distinct()
    )
    # Training documents score higher than unseen documents of equal quality, so evaluate the
    # threshold with held-out good documents, each upweighted to represent several.
    is_good = F.col("is_good")
    fold = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(HOLDOUT_MODULUS))
    is_held_out = (fold == 0) & F.lit(share is None)
    model = fit_importance_model(
        docs, valid_labels.filter(is_good & ~is_held_out), settings
    )
    weights = compute_importance_weights(docs, model)
    if share is None:
        gain = F.when(~is_good, 1).when(is_held_out, -HOLDOUT_MODULUS).otherwise(-1)
        k = estimate_good_documents(weights, valid_labels.withColumn("gain", gain))
    else:
        k = round(share * weights.count())
    return gumbel_top_k(docs, model, weights, k)
