"""Near-duplicate detection using SimHash and deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs in at most one bit. With that bit as a wildcard the segments are equal, so an equi-join on
all single-wildcard variants finds every matching pair.

A wildcard leaves the other half of its segment intact. That half is the variant's *anchor*. Equal
variants have equal anchors, so partitioning by anchor lets each task generate and count its
variants locally.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsieve.llm.columns import bytes_of, document_sort_key
from fieldsieve.llm.components import connected_components
from fieldsieve.llm.tables import (
    find_duplicate_keys,
    shuffle_partitions,
    stage_rows,
    store,
    union_all,
)

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256
# An anchor is a hot key if its row count exceeds the average rows per task divided by this value.
ANCHORS_PER_TASK = 4
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint: the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    A text with too few words forms one shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the `simhash` of a text column."""

    @F.arrow_udf("long")
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_simhashes(bytes_of(text))


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all distinct `fingerprint` pairs `low` < `high` at most `max_distance` bits apart.

    Fingerprints that share a variant are compared pairwise. Buckets larger than `max_bucket_size`
    are split and joined again on the bits outside the shared segment, which loses no matches.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be between 0 and {BITS - 1} bits")
    segments, width = max_distance // 2 + 1, BITS
    zero = F.lit(0).cast("long")
    initial_cols = {
        "variant": zero,
        "rest": F.col("fingerprint"),
        "hidden": zero,
        "must_differ": zero,
    }
    entries = fingerprints.select("fingerprint").distinct().withColumns(initial_cols)

    pairs = []
    while True:
        shared = store(_shared_variants(entries, width, segments), "variants")
        width -= width // segments
        should_split = (F.col("size") > max_bucket_size) & F.lit(width >= 2 * segments)
        pairs.append(_verified_pairs(shared.filter(~should_split), max_distance))
        entries = shared.filter(should_split)
        if entries.isEmpty():
            return union_all(pairs).distinct()


def _shared_variants(entries: DataFrame, width: int, segments: int) -> DataFrame:
    """Return the variants shared by multiple entries, with the entry count as `size`.

    Each entry is shuffled once per anchor rather than once per variant. Only the variants of hot
    anchors are shuffled individually. There are fewer than `ANCHORS_PER_TASK` hot anchors per task,
    which bounds the broadcast size.
    """
    num_partitions = shuffle_partitions(entries.sparkSession)
    halves = _explode_half_segments(entries, width, segments)
    threshold = entries.count() * 2 * segments / (num_partitions * ANCHORS_PER_TASK)
    hot_anchors = store(
        halves.groupBy("anchor").count().filter(F.col("count") > threshold),
        "hot-anchors",
    )

    def build_variants(how: str, partition_key: Column) -> DataFrame:
        selected = halves.join(F.broadcast(hot_anchors), "anchor", how)
        return _explode_variants(
            selected.repartition(num_partitions, partition_key), width, segments
        )

    size = F.count("*").over(Window.partitionBy("variant", "anchor"))
    shared = (
        build_variants("left_anti", F.col("anchor"))
        .withColumn("size", size)
        .filter("size > 1")
    )
    if not hot_anchors.isEmpty():
        hot_variants = build_variants("left_semi", F.xxhash64("fingerprint"))
        shared = shared.unionByName(
            hot_variants.join(find_duplicate_keys(hot_variants, "variant"), "variant")
        )
    return shared.drop("anchor")


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _lookup_by_half(
    width: int, segments: int, value: Callable[[range, range], int]
) -> Column:
    """Look up `value`, precomputed from the bit ranges of the row's `half` and its segment."""
    bounds = [width * index // (2 * segments) for index in range(2 * segments + 1)]
    values = (
        value(half, range(low, high))
        for low, middle, high in zip(bounds[::2], bounds[1::2], bounds[2::2])
        for half in (range(low, middle), range(middle, high))
    )
    return F.array(
        *(F.lit(_to_signed_int64(number)).cast("long") for number in values)
    )[F.col("half")]


def _bit_mask(positions: range) -> int:
    return 2**positions.stop - 2**positions.start


def _explode_half_segments(entries: DataFrame, width: int, segments: int) -> DataFrame:
    """Explode the `width` bits of `rest` into one row per segment `half`, with its `anchor`."""
    anchor_mask = _lookup_by_half(
        width, segments, lambda half, segment: _bit_mask(segment) - _bit_mask(half)
    )
    halves = entries.withColumn(
        "half", F.explode(F.sequence(F.lit(0), F.lit(2 * segments - 1)))
    )
    anchor = F.xxhash64("variant", "half", F.col("rest").bitwiseAND(anchor_mask))
    return halves.withColumn("anchor", anchor)


def _explode_variants(halves: DataFrame, width: int, segments: int) -> DataFrame:
    """Explode each half into one row per bit, with that bit as the wildcard.

    Equal segments share all their variants. To match them only once, `must_differ` flags every
    wildcard except a segment's first, and `hidden` stores the masked bits.
    """
    by_half = partial(_lookup_by_half, width, segments)
    wildcard, rest = F.col("wildcard"), F.col("rest")

    def shift_right(bits: Column, num_bits: Column) -> Column:
        return F.call_function("shiftrightunsigned", bits, num_bits.cast("int"))

    wildcards = F.sequence(
        by_half(lambda half, _: half[0]), by_half(lambda half, _: half[-1])
    )
    wildcard_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), wildcard.cast("int")
    )
    variant_mask = by_half(lambda _, segment: _bit_mask(segment)).bitwiseXOR(
        wildcard_bit
    )
    low_bits = rest.bitwiseAND(
        by_half(lambda _, segment: _bit_mask(range(segment.start)))
    )
    high_bits = rest.bitwiseAND(
        by_half(lambda _, segment: _bit_mask(range(segment.stop, BITS)))
    )
    segment_width = by_half(lambda _, segment: len(segment))
    is_after_first = (wildcard > by_half(lambda _, segment: segment.start)).cast("long")
    return halves.withColumn("wildcard", F.explode(wildcards)).select(
        "fingerprint",
        "anchor",
        F.xxhash64("variant", wildcard, rest.bitwiseAND(variant_mask)).alias("variant"),
        low_bits.bitwiseOR(shift_right(high_bits, segment_width)).alias("rest"),
        (F.shiftleft("hidden", 1) + shift_right(rest, wildcard).bitwiseAND(1)).alias(
            "hidden"
        ),
        (F.shiftleft("must_differ", 1) + is_after_first).alias("must_differ"),
    )


def _verified_pairs(variants: DataFrame, max_distance: int) -> DataFrame:
    def xor_pair(name: str) -> Column:
        return F.col(f"low.{name}").bitwiseXOR(F.col(f"high.{name}"))

    low = F.col("low.fingerprint")
    high = F.col("high.fingerprint")
    must_differ = F.col("low.must_differ")
    join_conditions = [
        F.col("low.variant") == F.col("high.variant"),
        low < high,
        xor_pair("hidden").bitwiseAND(must_differ) == must_differ,
        F.bit_count(xor_pair("fingerprint")) <= max_distance,
    ]
    pairs = variants.alias("low").join(variants.alias("high"), join_conditions)
    return pairs.select(low.alias("low"), high.alias("high"))


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, which identifies the row's connected component of similar fingerprints."""
    roots = connected_components(find_similar_fingerprints(df, max_distance))
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows and ids are preserved. A group with only null ids has a null `component_id`.
    Empty input returns no rows, and extra columns are ignored.
    """
    hashed = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_component_roots(store(hashed, "simhashes"), max_distance)
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    # Materialize the component ids so they get their own shuffle and Spark can split skewed groups.
    joined = grouped.join(store(component_ids, "groups"), "root")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of
    the text, and only one of any identical rows is kept. Texts are never shuffled.
    """
    staged = stage_rows(docs, "documents")
    doc_id = F.col("record.doc_id")
    text = F.col("record.text")
    hashed = staged.table.select(
        F.struct(document_sort_key(doc_id, text).alias("seniority"), "row").alias(
            "claim"
        ),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    grouped = _with_component_roots(store(hashed, "simhashes"), max_distance)
    representatives = grouped.groupBy("root").agg(F.min("claim")["row"].alias("row"))
    return staged.attach(representatives).filter(F.size("notes") > 0).select("record.*")
