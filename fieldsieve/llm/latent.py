"""Latent semantic analysis: a randomised SVD (Halko et al., 2011) of TF-IDF passages.

The matrix of passages by hashed terms is stored as a DataFrame with one row per distinct text. Each
task multiplies its partition by a thin matrix, and only the sum of these products is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.llm.batches import (
    Batches,
    concat_text_bytes,
    chunk_by_bytes,
    positions_within_groups,
    sum_over_rows,
)
from fieldsieve.llm.tables import store
from fieldsieve.llm.words import Tokens, hash_to_bucket, tokenize

OVERSAMPLING = 8
PASSAGE_BATCH_SIZE = 1024
CELL_BATCH_SIZE = 512
# Multiplying in larger batches means fewer updates to each term's running total.
MATRIX_BATCH_BYTES = 1 << 20
# Each task emits a model-sized partial product, so it needs enough input to amortise that cost.
MIN_WORDS_PER_TASK = 1_000_000
MAX_WORDS_PER_TASK = 50_000_000
# A component with the weight of fewer passages than this is never damped, however high it ranks.
TREND_PASSAGES = 4.0
# Regularisation that spreads components left undetermined by a tiny corpus across all terms.
RIDGE = 1e-3
# Above this many passages, the ridge term scales with the count so it is not lost to rounding.
RIDGE_PASSAGES = 200_000


@dataclass(frozen=True)
class LatentSettings:
    """Dimensions and fitting parameters of the latent space.

    bucket_bits: words are hashed to 2 ** bucket_bits terms. This and `rank` set the model size.
    passage_words: passage length, which must be even. Embedded passages overlap by half.
    """

    bucket_bits: int = 15
    rank: int = 128
    passage_words: int = 32
    power_iterations: int = 1
    seed: int = 42

    @property
    def terms(self) -> int:
        return 1 << self.bucket_bits

    @property
    def term_type(self) -> np.dtype:
        """The smallest dtype that can hold every term id and the padding id."""
        return np.min_scalar_type(self.terms)


@dataclass(frozen=True)
class PassageEmbeddings:
    """Unit-length passage `vectors`, with text indices (`owners`) and word offsets (`starts`)."""

    vectors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """The `idf` and latent vector of each term. A final row of zeros pads short passages."""

    idf: np.ndarray
    term_vectors: np.ndarray
    settings: LatentSettings

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[hash_to_bucket(hashes, self.settings.bucket_bits)]

    def embed(self, tokens: Tokens) -> Iterator[PassageEmbeddings]:
        """Embed all passages in batches. Overlapping passages reuse their shared half's sum."""
        stride = self.settings.passage_words // 2
        terms, counts = _build_term_rows(tokens, stride, self.settings, least_rows=2)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        positions = positions_within_groups(counts)
        for start in range(0, len(terms) - 1, PASSAGE_BATCH_SIZE):
            block = slice(start, start + PASSAGE_BATCH_SIZE + 1)
            half_sums = np.zeros(
                (len(terms[block]), self.term_vectors.shape[1]), np.float32
            )
            for column in terms[block].T:
                half_sums += self.term_vectors.take(column, axis=0)
            starts = np.flatnonzero(positions[block][1:])
            vectors = _normalise_rows(half_sums[starts] + half_sums[starts + 1])
            yield PassageEmbeddings(
                vectors, text_ids[block][starts], positions[block][starts] * stride
            )


def tokenize_lowercase(texts: pa.Array) -> Tokens:
    return tokenize(pc.utf8_lower(texts), keep_marks=False)


def fit_latent_space(
    texts: DataFrame, settings: LatentSettings = LatentSettings()
) -> LatentSpace:
    """Fit a latent space on every row of the `text` column, which must be non-null, valid UTF-8.

    A term's vector is its row of the right singular vectors, rescaled so its norm equals its IDF.
    Otherwise rare words, which are the most informative, would have near-zero vectors. The leading
    components only separate languages and genres, so they are damped to the weight of the others.
    """
    matrix = _build_passage_matrix(texts, settings)
    idf, num_passages = _compute_idf(matrix, settings)
    eigenvalues, vectors = _randomised_svd(matrix, num_passages, idf, settings)
    damping_threshold = max(np.median(eigenvalues), TREND_PASSAGES)
    vectors *= damping_threshold / np.maximum(eigenvalues, damping_threshold)
    for block, idf_block in zip(_row_blocks(vectors), _row_blocks(idf)):
        block[:] = _normalise_rows(block) * idf_block[:, None]
    return LatentSpace(idf, vectors, settings)


def _build_passage_matrix(texts: DataFrame, settings: LatentSettings) -> DataFrame:
    """Return each distinct text's count (`copies`) and packed `terms`, sorted within passages."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                tokens = tokenize_lowercase(batch["text"][chunk])
                terms, counts = _build_term_rows(
                    tokens, settings.passage_words, settings
                )
                by_text = np.split(
                    np.sort(terms).astype(settings.term_type), counts.cumsum()[:-1]
                )
                packed = pa.array(
                    [text_terms.tobytes() for text_terms in by_text], pa.binary()
                )
                yield pa.record_batch(
                    {"text_hash": batch["text_hash"][chunk], "terms": packed}
                )

    hashed = texts.select(F.xxhash64("text").alias("text_hash"), "text")
    encoded = hashed.mapInArrow(encode, "text_hash long, terms binary")
    return store(
        encoded.groupBy(encoded.columns).agg(F.count("*").alias("copies")), "passages"
    )


def _unpack_passages(
    packed: pa.Array, settings: LatentSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed texts into one row of terms per passage, plus each text's passage count."""
    data, bounds = concat_text_bytes(packed)
    terms = np.frombuffer(data, settings.term_type).reshape(-1, settings.passage_words)
    return terms, np.diff(bounds) // (terms.itemsize * settings.passage_words)


def _randomised_svd(
    matrix: DataFrame, num_passages: int, idf: np.ndarray, settings: LatentSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix's largest squared singular values and their right singular vectors.

    Duplicate texts count once, so a large group of them cannot dominate the leading components.
    """
    words = num_passages * settings.passage_words
    cores = matrix.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(words // MIN_WORDS_PER_TASK + 1, cores), words // MAX_WORDS_PER_TASK + 1
    )
    terms_df = matrix.select("terms").coalesce(num_tasks)
    shape = (settings.terms + 1, settings.rank + OVERSAMPLING)
    product = np.random.default_rng(settings.seed).standard_normal(shape, np.float32)
    for _ in range(settings.power_iterations + 1):
        basis = _orthonormalise(product)
        product = _times_gram_matrix(terms_df, basis, idf, settings)
        _add_scaled(product, RIDGE * max(num_passages / RIDGE_PASSAGES, 1), basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    del product
    return eigenvalues[OVERSAMPLING:], basis @ eigenvectors[:, OVERSAMPLING:]


def _compute_idf(matrix: DataFrame, settings: LatentSettings) -> tuple[np.ndarray, int]:
    """Return each term's passage-level IDF and the passage count, both including duplicates."""

    def add_frequencies(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_by_bytes(batch["terms"]):
            terms, counts = _unpack_passages(batch["terms"][chunk], settings)
            copies = np.repeat(batch["copies"][chunk].to_numpy(), counts)
            is_last = np.diff(terms, append=settings.terms) > 0
            np.add.at(totals, terms[is_last], np.repeat(copies, is_last.sum(axis=1)))
            totals[-1] += copies.sum()

    totals = sum_over_rows(
        matrix.drop("text_hash"), add_frequencies, (settings.terms + 1,), np.int64
    )
    frequencies = totals[:-1]
    num_passages = int(totals[-1])
    idf = np.append(np.log1p((num_passages + 1) / (frequencies + 1)), 0)
    return idf.astype(np.float32), num_passages


def _times_gram_matrix(
    matrix: DataFrame, basis: np.ndarray, idf: np.ndarray, settings: LatentSettings
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where the rows of A are unit-length TF-IDF passage vectors.

    IDF scaling is applied on the driver before and after, so tasks only need to sum rows.
    """
    basis_bc = matrix.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def add_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_by_bytes(batch["terms"], MATRIX_BATCH_BYTES):
            terms, _ = _unpack_passages(batch["terms"][chunk], settings)
            squared_idf = idf.take(terms) ** 2
            cross_terms = squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])
            projected = _sum_selected_rows(basis_bc.value, terms)
            projected /= (squared_idf.sum(axis=1) + 2 * cross_terms.sum(axis=1))[
                :, None
            ]

            postings = (
                np.argsort(terms, axis=None, kind="stable") // settings.passage_words
            )
            term_counts = np.bincount(terms.ravel())[: settings.terms]
            starts = np.cumsum(term_counts) - term_counts
            for count in np.unique(term_counts[term_counts > 0]):
                term_ids = np.flatnonzero(term_counts == count)
                positions = starts[term_ids, None] + np.arange(count)
                total[term_ids] += _sum_selected_rows(projected, postings[positions])

    try:
        product = sum_over_rows(matrix, add_product, basis.shape, np.float32)
    finally:
        basis_bc.destroy()
    product *= idf[:, None]
    return product


def _sum_selected_rows(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `rows[indices].sum(axis=1)` in blocks that fit in the CPU cache."""
    sums = np.empty((len(indices), rows.shape[1]), rows.dtype)
    ones = np.ones(indices.shape[1], rows.dtype)
    step = max(CELL_BATCH_SIZE // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        selected = rows.take(indices[start : start + step].T, axis=0)
        np.dot(
            ones,
            selected.reshape(len(ones), -1),
            out=sums[start : start + step].ravel(),
        )
    return sums


def _build_term_rows(
    tokens: Tokens, width: int, settings: LatentSettings, least_rows: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term ids of all texts in rows padded to `width`, plus each text's row count.

    Terms are deduplicated within each half-passage so that a repeated word cannot dominate.
    """
    counts = tokens.counts
    row_counts = np.where(counts > 0, np.maximum(-(-counts // width), least_rows), 0)
    offsets = (np.cumsum(row_counts) - row_counts) * width - tokens.bounds[:-1]
    terms = np.full(row_counts.sum() * width, settings.terms)
    positions = np.arange(len(tokens.hashes)) + np.repeat(offsets, counts)
    terms[positions] = hash_to_bucket(tokens.hashes, settings.bucket_bits)
    halves = np.sort(terms.reshape(-1, settings.passage_words // 2))
    halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = settings.terms
    return halves.reshape(-1, width), row_counts


def _row_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split `rows` into views so that a matrix can be updated in place without a full copy."""
    return np.array_split(rows, 32)


def _add_scaled(total: np.ndarray, factor: float, rows: np.ndarray) -> None:
    for block, addend in zip(_row_blocks(total), _row_blocks(rows)):
        block += factor * addend


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    """Orthonormalise `columns` in place using Cholesky QR.

    This requires double precision, so rows are upcast one block at a time to limit memory use.
    """
    blocks = _row_blocks(columns)
    gram = sum(block.T @ block.astype(np.float64) for block in blocks)
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    for block in blocks:
        block[:] = block @ whitening
    return columns


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.maximum(norms, 1e-20)[:, None]
