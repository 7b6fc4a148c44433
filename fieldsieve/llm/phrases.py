"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts that compress well together produce similar Lempel-Ziv dictionaries. The Jaccard similarity
of their phrase sets is a proxy for this, and is estimated from the smallest hashes of each set.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once
from fieldsieve.llm.columns import bytes_of, text_or_empty
from fieldsieve.llm.words import hash_to_bucket, mix64

SIGNATURE_SIZE = 128
SEPARATOR = "-"
PRIME = 2**63 - 25
SIGNATURE_CACHE_SIZE = 8


def lz78_phrases(text: bytes) -> set[int]:
    """Build the LZ78 dictionary, where each phrase is the shortest unseen prefix of the remainder.

    Each phrase is encoded as a base-256 integer: a leading 1 followed by the phrase's bytes.
    """
    phrases: set[int] = set()
    phrase = 1
    for byte in text:
        phrase = phrase * 256 + byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 1
    return phrases


def signature(text: bytes, size: int = SIGNATURE_SIZE) -> str:
    """Return the `size` smallest distinct 32-bit phrase hashes, hex-encoded in ascending order."""
    residues = np.array([phrase % PRIME for phrase in lz78_phrases(text)], np.int64)
    hashes = np.sort(hash_to_bucket(mix64(residues.view(np.uint64)), 32))
    min_hashes = hashes[np.diff(hashes, prepend=-1) > 0][:size]
    return min_hashes.astype(">u4").tobytes().hex(SEPARATOR, 4)


def phrase_fingerprints(*texts: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array of each full text's `signature`. Null or empty text has an empty signature.

    An LRU cache shared across the columns avoids reparsing recently seen texts.
    """

    @F.arrow_udf("array<string>")
    def signatures(*columns: pa.Array) -> pa.Array:
        cached_signature = lru_cache(SIGNATURE_CACHE_SIZE)(
            partial(signature, size=size)
        )
        rows = (
            [cached_signature(text.as_py()) for text in row] for row in zip(*columns)
        )
        return pa.array(rows, pa.list_(pa.string()))

    return signatures(*map(bytes_of, texts))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints, from 0 to 1.

    This is the fraction of the `size` smallest hashes in their union that appear in both. It is
    exact when the texts have at most `size` phrases combined. A null fingerprint is treated as
    empty, and two empty fingerprints have similarity 1.
    """

    def parse_hashes(fingerprint: Column | str) -> Column:
        return F.array_remove(F.split(text_or_empty(fingerprint), SEPARATOR), "")

    def compute_similarity(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        return bind_once(
            F.slice(F.sort_array(F.array_union(pair[0], pair[1])), 1, size),
            lambda min_hashes: F.try_divide(
                F.size(F.array_intersect(min_hashes, intersection)), F.size(min_hashes)
            ),
        )

    return F.coalesce(
        bind_once(F.array(parse_hashes(left), parse_hashes(right)), compute_similarity),
        F.lit(1.0),
    )


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add each text's `fingerprint` to `docs`, overwriting any existing column of that name.

    Rows are processed independently: identical texts get identical fingerprints, null ids and
    duplicate rows pass through, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", phrase_fingerprints("text", size=size)[0])
