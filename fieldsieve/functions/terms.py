"""Unigram and bigram counts and TF-IDF weights for feature texts.

Exploding texts into terms would produce forty times as many rows and require a shuffle to regroup
them. Instead, each task builds a sparse document-term matrix per Arrow batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"\w{2,}")
MAX_BATCH_TEXTS = 2500
MAX_BATCH_BYTES = 2 << 20


def text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield bounded row slices of a batch, as a term matrix uses far more memory than its texts.

    Slices are limited by bytes as well as row count, because a larger vocabulary means more entries
    per text. A row that exceeds the byte limit gets its own slice.
    """
    start, row_count = 0, len(columns[0])
    while start < row_count:
        size = min(MAX_BATCH_TEXTS, row_count - start)
        while (
            size > 1
            and sum(c.slice(start, size).nbytes for c in columns) > MAX_BATCH_BYTES
        ):
            size = (size + 1) // 2
        yield slice(start, start + size)
        start += size


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches using `text_slices`."""
    return (batch[rows] for batch in batches for rows in text_slices(*batch.columns))


@dataclass(frozen=True)
class TermMatrix:
    """Sparse document-term matrix for a batch of texts, in coordinate (COO) format.

    `text_no`, `term_no` and `counts` hold the nonzero entries, ordered by text and then by term.
    `terms` is sorted, so each text's summation order is independent of the batch it is in.
    """

    text_count: int
    terms: pa.Array
    text_no: np.ndarray
    term_no: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermMatrix:
        """Count the terms in `texts` by integer ID, building strings only for distinct terms."""
        words, word_ids, text_ids = _encode_words(texts)
        same_text = text_ids[:-1] == text_ids[1:]
        bigrams = pa.array(
            (word_ids[:-1] * len(words) + word_ids[1:])[same_text]
        ).dictionary_encode()
        bigram_words = map(
            words.take, np.divmod(bigrams.dictionary.to_numpy(), len(words))
        )
        terms = pa.concat_arrays(
            [words, pc.binary_join_element_wise(*bigram_words, " ")]
        )
        occurrences = np.concatenate(
            [word_ids, bigrams.indices.to_numpy() + len(words)]
        )
        text_ids = np.concatenate([text_ids, text_ids[1:][same_text]])

        order = pc.sort_indices(terms).to_numpy()
        term_ids = np.argsort(order)[occurrences]
        flat_indices, counts = np.unique(
            text_ids * len(order) + term_ids, return_counts=True
        )
        return cls(
            len(texts), terms.take(order), *np.divmod(flat_indices, len(order)), counts
        )

    def weights(self, idf: pa.ChunkedArray) -> np.ndarray:
        """Compute each entry's TF-IDF weight, using sublinear TF and L2 normalization per text.

        Terms with a null `idf` are out of vocabulary and get zero weight.
        """
        tfidf = (1 + np.log(self.counts)) * idf.fill_null(0).to_numpy()[self.term_no]
        norms = np.sqrt(self.sum_by_text(tfidf * tfidf))
        return tfidf / np.where(norms > 0, norms, 1)[self.text_no]

    def sum_by_text(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values` for each text."""
        return np.bincount(self.text_no, entry_values, minlength=self.text_count)

    def lists(
        self, selection: np.ndarray | slice = slice(None), **extra_fields: np.ndarray
    ) -> pa.ListArray:
        """List each text's selected entries as structs of `term`, `term_count` and extra fields."""
        fields = {
            "term": self.terms.take(self.term_no[selection]),
            "term_count": self.counts[selection],
            **{name: values[selection] for name, values in extra_fields.items()},
        }
        offsets = np.searchsorted(
            self.text_no[selection], np.arange(self.text_count + 1)
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the word ID and text index of each word occurrence, in order.

    Most tokens repeat across texts, so only distinct tokens are split into words.
    """
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten().dictionary_encode()
    distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
    token_words = pa.array(
        [WORD_PATTERN.findall(token.lower()) for token in distinct_tokens],
        pa.list_(pa.string()),
    )
    words = token_words.flatten().dictionary_encode()
    word_lists = pa.ListArray.from_arrays(token_words.offsets, words.indices).take(
        tokens.indices
    )
    text_ids = token_lists.value_parent_indices().take(
        word_lists.value_parent_indices()
    )
    return (
        words.dictionary,
        word_lists.flatten().to_numpy().astype(np.int64),
        text_ids.to_numpy(),
    )


def counted_terms(text: Column | str) -> Column:
    """Return a (term, term_count) struct for each distinct term in `text`, in code point order."""

    @F.arrow_udf("array<struct<term:string,term_count:bigint>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return TermMatrix.of(texts).lists()

    return count_terms(text)
