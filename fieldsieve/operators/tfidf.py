"""TF-IDF weights with sublinear term frequency and L2 normalization.

MLlib's `IDF` lacks the +1 that gives terms found in every example a non-zero weight, and its
`CountVectorizer` holds the whole vocabulary in one process. Table and column names are terms, so
the vocabulary grows with the catalogue and is kept as a DataFrame.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.terms import TermMatrix, counted_terms, split_batches
from fieldsieve.operators.scale import get_broadcast_limit, find_min_broadcast_frequency
from fieldsieve.session import materialize, store

# Each Python worker holds its own copy of the common terms, so the broadcast limit is divided
# among an executor's workers.
WORKERS_PER_EXECUTOR = 4


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table with one row per `term`, split into a broadcast part and a joined part.

    The `common` terms, as many as fit the broadcast limit, are sorted by `checksum` and broadcast.
    They cover most occurrences and all the hot keys. The `rare` terms, if any, are looked up with
    a join.
    """

    common: Broadcast[pa.Table]
    rare: DataFrame | None

    @classmethod
    def split(cls, table: DataFrame, table_bytes: int | None = None) -> Vocabulary:
        """Split a materialized `table` by `example_count`. `table_bytes` may avoid measuring it."""
        spark = table.sparkSession
        max_bytes = get_broadcast_limit(spark) // WORKERS_PER_EXECUTOR
        fits_broadcast = table_bytes is not None and table_bytes <= max_bytes
        threshold = (
            0
            if fits_broadcast
            else find_min_broadcast_frequency(table, "example_count", max_bytes)
        )
        is_common = F.col("example_count") >= threshold
        indexed = (
            table.filter(is_common).withColumn("checksum", F.crc32("term")).toArrow()
        )
        common = spark.sparkContext.broadcast(
            indexed.sort_by("checksum").combine_chunks()
        )
        return cls(common, table.filter(~is_common) if threshold else None)

    def with_rare_entries(self, texts: DataFrame) -> DataFrame:
        """Add `rare_entries`: the vocabulary rows for the rare terms in each `feature_text`."""
        return with_rare_term_entries(texts, rare_entries=self)

    def join_rare(
        self, rows: DataFrame, texts_with_ids: DataFrame, output_column: str
    ) -> DataFrame:
        """Join the rare term entries of `texts_with_ids` to `rows` on `_row`, as `output_column`.

        Both sides of the join on term come directly from a shuffle, so Spark can split the skewed
        partition of a term that is rare in the vocabulary but frequent in these texts.
        """
        if self.rare is None:
            return rows.withColumn(output_column, F.lit(None))
        join_condition = [
            a == b for a, b in zip(term_sort_keys("wanted"), term_sort_keys("term"))
        ]
        joined = self.uncommon_terms(texts_with_ids).join(
            self.rare.hint("merge"), join_condition
        )
        matches = joined.select(F.explode("_rows").alias("_row"), *self.rare.columns)
        entries = F.collect_list(F.struct(*self.rare.columns)).alias(output_column)
        entries_by_text = matches.groupBy("_row").agg(entries)
        return rows.join(entries_by_text.hint("merge"), "_row", "left")

    def uncommon_terms(self, texts_with_ids: DataFrame) -> DataFrame:
        """Return each non-broadcast term (`wanted`) once per batch, with its row IDs (`_rows`)."""
        common = self.common

        def find_uncommon_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                matrix = TermMatrix.of(batch["feature_text"])
                is_common = pc.is_in(
                    matrix.terms, _filter_by_term_checksum(common.value, matrix)["term"]
                )
                indices = np.flatnonzero(
                    ~is_common.to_numpy(zero_copy_only=False)[matrix.term_no]
                )
                indices = indices[np.argsort(matrix.term_no[indices], kind="stable")]
                term_nos, offsets = np.unique(
                    matrix.term_no[indices], return_index=True
                )
                row_ids = batch["_row"].take(matrix.text_no[indices])
                row_ids_by_term = pa.ListArray.from_arrays(
                    np.append(offsets, len(indices)), row_ids
                )
                yield pa.record_batch(
                    {"wanted": matrix.terms.take(term_nos), "_rows": row_ids_by_term}
                )

        texts = texts_with_ids.select("_row", "feature_text")
        return texts.mapInArrow(
            find_uncommon_terms, "wanted string, _rows array<bigint>"
        )


def term_sort_keys(term: str) -> list[Column]:
    """Return sort keys that group equal terms. The hash goes first as most terms share a prefix."""
    return [F.xxhash64(term), F.col(term)]


def numbered_texts(texts: DataFrame) -> DataFrame:
    """Add a unique `_row` ID and store the result, since a task retry could assign other IDs."""
    return store(texts.withColumn("_row", F.monotonically_increasing_id()), "texts")


def with_rare_term_entries(texts: DataFrame, **vocabularies: Vocabulary) -> DataFrame:
    """Add a column of rare term entries per named vocabulary, shuffling `texts` at most once."""
    needs_join = any(
        vocabulary.rare is not None for vocabulary in vocabularies.values()
    )
    rows = texts_with_ids = numbered_texts(texts) if needs_join else texts
    for column, vocabulary in vocabularies.items():
        rows = vocabulary.join_rare(rows, texts_with_ids, column)
    return rows.drop("_row") if needs_join else rows


def lookup_term_entries(
    matrix: TermMatrix, common: pa.Table, rare_entries: pa.Array
) -> pa.Table:
    """Look up the vocabulary row for each term in a batch. Out-of-vocabulary terms get nulls."""
    entries = _filter_by_term_checksum(common, matrix)
    if rare_entries.null_count < len(rare_entries):
        rare = pa.Table.from_struct_array(rare_entries.flatten())
        entries = pa.concat_tables([entries, rare.cast(entries.schema)])
    return entries.take(pc.index_in(matrix.terms, entries["term"]))


def _filter_by_term_checksum(entries: pa.Table, matrix: TermMatrix) -> pa.Table:
    """Return the entries whose checksum matches a term in the batch, using binary search."""
    terms = matrix.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    term_checksums = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms))
    entry_checksums = entries["checksum"].to_numpy()
    ends = np.searchsorted(entry_checksums, term_checksums, side="right")
    counts = ends - np.searchsorted(entry_checksums, term_checksums)
    row_indices = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
    return entries.drop_columns("checksum").take(row_indices)


def count_terms(texts: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode each `feature_text` into one row per distinct term, with its `term_count`."""
    return texts.select(*passthrough_columns, F.inline(counted_terms("feature_text")))


def compute_idf(
    example_count: Column | np.ndarray, text_count: int
) -> Column | np.ndarray:
    """Compute smoothed IDF from document frequencies given as a Spark column or NumPy array."""
    log = np.log if isinstance(example_count, np.ndarray) else F.log
    return log((1 + text_count) / (1 + example_count)) + 1


def inverse_document_frequencies(texts: DataFrame, text_count: int) -> DataFrame:
    """Return each term with its document frequency (`example_count`) and `idf`."""

    def count_texts_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = TermMatrix.of(batch["feature_text"])
            yield pa.record_batch(
                {"term": matrix.terms, "texts": np.bincount(matrix.term_no)}
            )

    batch_counts = texts.select("feature_text").mapInArrow(
        count_texts_per_term, "term string, texts bigint"
    )
    counts = batch_counts.groupBy("term").agg(F.sum("texts").alias("example_count"))
    return counts.withColumn("idf", compute_idf(F.col("example_count"), text_count))


def fit_vocabulary(texts: DataFrame, text_count: int) -> Vocabulary:
    """Build a `Vocabulary` from the inverse document frequencies of `texts`."""
    return Vocabulary.split(
        materialize(inverse_document_frequencies(texts, text_count))
    )


def compute_tfidf_weights(
    texts: DataFrame, vocabulary: Vocabulary, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `count_terms` with a TF-IDF `weight`, L2-normalized per text."""
    common = vocabulary.common

    @F.arrow_udf("array<struct<term:string,term_count:bigint,weight:double>>")
    def compute_weights(batch: pa.Array, rare_entries: pa.Array) -> pa.Array:
        matrix = TermMatrix.of(batch)
        entries = lookup_term_entries(matrix, common.value, rare_entries)
        return matrix.lists(weight=matrix.weights(entries["idf"]))

    weighted_terms = compute_weights("feature_text", "rare_entries")
    return vocabulary.with_rare_entries(texts).select(
        *passthrough_columns, F.inline(weighted_terms)
    )
