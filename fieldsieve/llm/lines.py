"""Line deduplication using a partition-based edit distance join (Li et al., 2011) in native Spark.

If a line is split into k + 1 segments, k edits leave at least one segment unchanged. Any line
within k edits therefore contains that segment, near a position determined by the two lengths. Each
line probes a segment index with those few substrings, and candidates are verified by edit distance.

Lines in hot buckets are filtered further before pairing: by character histogram and, where the
histogram buckets are also hot, by deletion variants. Neither step introduces false negatives.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once, array_literal
from fieldsieve.llm.columns import document_sort_key
from fieldsieve.llm.edit_distance import banded_edit_distance
from fieldsieve.llm.tables import (
    StagedTable,
    find_duplicate_keys,
    shuffle_partitions,
    stage_rows,
    store,
)
from fieldsieve.operators.scale import add_optimizer_barrier

MAX_EDITS = 2
MAX_BUCKET_SIZE = 32
# Long segments round down to a multiple of this, so lines of similar length mostly share a layout.
WIDTH_STEP = 8
CHARACTER_CLASSES = 11
HISTOGRAM_MASK = 2**61 - 1
# Roughly how many deletion variants can be generated and joined for the cost of one candidate pair.
VARIANTS_PER_PAIR = 8


@dataclass(frozen=True)
class LineDedupResult:
    """Line deduplication output. Identical lines form a class, identified by its first occurrence.

    documents: one row per input row, with `doc_id`, the remaining `text`, `n_lines`, `n_removed`,
        `n_links` and `matches`. `matches` lists each line that has an exact duplicate or a link:
        its zero-based `line_no`, its class (`class_doc_id`, `class_line_no`), the class's
        `n_copies` and `n_links`, the earliest line within the threshold (`earliest_doc_id`,
        `earliest_line_no`), and `is_removed`.
    links: one row per pair of classes within the threshold, with the earlier class's `doc_id` and
        `line_no`, `later_doc_id`, `later_line_no` and their edit `distance`.
    """

    documents: DataFrame
    links: DataFrame


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, max_bucket_size: int = MAX_BUCKET_SIZE
) -> LineDedupResult:
    """Remove each line within `max_edits` of an earlier line, ordered by `doc_id` and position.

    Lines are split on line feeds and compared against the original input. Blank lines are always
    kept. Documents are never shuffled, and only candidate pairs are compared by text; exact
    duplicates are detected with 96 hash bits. `max_bucket_size` affects how candidates are
    generated, but not the result.

    Null text stays null and, like empty text, has no lines. Long lines are compared in full. Null
    ids sort last, and ties on id are broken by text hash. Among duplicate rows, only one keeps its
    lines. Empty input produces empty output, and extra columns are ignored.
    """
    distance = banded_edit_distance(F.col("a.text"), F.col("b.text"), max_edits)
    staged = stage_rows(docs.select("doc_id", "text"), "documents")
    occurrences = _explode_lines(staged)
    classes = store(_distinct_lines(occurrences, max_edits), "line-classes")

    shared_keys = store(_shared_substring_keys(classes, max_edits), "shared-substrings")
    pairs = store(
        _segment_pairs(shared_keys.filter(F.col("size") <= max_bucket_size), max_edits),
        "pairs",
    )
    hot_line_ids = shared_keys.filter(F.col("size") > max_bucket_size).select("line")
    candidate_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("line")
    ).union(hot_line_ids)
    texts = store(
        _fetch_line_texts(staged, classes.join(candidate_ids, "line", "left_semi")),
        "line-texts",
    )
    hot_texts = texts.join(hot_line_ids, "line", "left_semi")
    pairs = pairs.union(hot_bucket_candidates(hot_texts, max_edits, max_bucket_size))

    links = store(
        _verify_pairs(pairs.distinct(), texts, distance, max_edits), "line-links"
    )
    return LineDedupResult(
        documents=_rebuild_documents(
            staged.attach(_build_line_matches(occurrences, classes, links))
        ),
        links=links.select(
            "earlier.place.doc_id",
            "earlier.place.line_no",
            F.col("later.place.doc_id").alias("later_doc_id"),
            F.col("later.place.line_no").alias("later_line_no"),
            "distance",
        ),
    )


def _explode_lines(staged: StagedTable) -> DataFrame:
    """Return one row per non-blank line, with its `text`, two hashes and the sort key `place`."""
    text = F.col("record.text")
    ranked = staged.table.select(
        "row", text, document_sort_key(F.col("record.doc_id"), text).alias("rank")
    )
    lines = ranked.select(
        "rank", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return lines.filter(F.ltrim("text", F.lit(" \t\r")) != "").select(
        F.struct("rank.*", "row", "line_no").alias("place"),
        F.xxhash64("text").alias("hash"),
        F.crc32("text").alias("check"),
        "text",
    )


def _distinct_lines(occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per distinct line, with a unique `line` id and without the text."""
    with_length = occurrences.withColumn("length", F.length("text"))
    with_keys = with_length.withColumn(
        "keys", substring_keys(F.col("text"), F.col("length"), max_edits)
    )
    first_occurrences = with_keys.groupBy("hash", "check").agg(
        F.min(F.struct("place", "length", "keys")).alias("first"),
        F.count("*").alias("n_copies"),
    )
    line_id = F.monotonically_increasing_id().alias("line")
    return first_occurrences.select(line_id, "hash", "check", "n_copies", "first.*")


def substring_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return hashes of a line's `max_edits` + 1 segments, followed by its other probe substrings.

    Probes target lines of the same length or up to `max_edits` shorter. Segment i only needs to be
    probed at positions with at most i edits before it and `max_edits` - i after it. The last
    segment absorbs the remainder, so it extends to the end of the line and is keyed by its suffix.
    """

    def segment_width(line_length: Column) -> Column:
        base_width = (F.greatest(line_length, F.lit(0)) / (max_edits + 1)).cast("int")
        return F.when(
            base_width >= 2 * WIDTH_STEP, base_width - base_width % WIDTH_STEP
        ).otherwise(base_width)

    def build_keys(width: Column) -> Column:
        def hash_segment(segment: int, shift: int) -> Column:
            start = segment * width + shift if segment < max_edits else length - width
            return F.xxhash64(
                F.lit(segment), width, F.substring(text, start + 1, width)
            )

        segment_keys = [hash_segment(segment, 0) for segment in range(max_edits + 1)]
        shifted_keys = [
            hash_segment(segment, shift)
            for segment in range(max_edits)
            for shift in range(max(-segment, segment - max_edits), segment + 1)
            if shift
        ]
        return F.array(*segment_keys, *shifted_keys)

    max_width = segment_width(length)
    min_width = segment_width(length - max_edits)
    return F.concat(
        build_keys(max_width),
        F.when(min_width < max_width, build_keys(min_width)).otherwise(F.array()),
    )


def _shared_substring_keys(classes: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys that occur more than once, with their lines and bucket `size`."""
    keys = classes.select("line", "length", F.posexplode("keys").alias("index", "key"))
    entries = keys.select(
        "key", "line", "length", (F.col("index") <= max_edits).alias("is_segment")
    )
    return entries.join(find_duplicate_keys(entries, "key"), "key")


def _segment_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate pairs where a probe key of one line matches a segment of the other."""
    length_diff = F.col("b.length") - F.col("a.length")
    join_conditions = [
        F.col("a.key") == F.col("b.key"),
        F.col("a.is_segment"),
        length_diff.between(0, max_edits),
        (length_diff > 0) | (F.col("a.line") < F.col("b.line")),
    ]
    return _self_join_pairs(entries, join_conditions).distinct()


def hot_bucket_candidates(
    texts: DataFrame, max_edits: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return candidate `line` pairs (`left` < `right`), including all within `max_edits` by `text`.

    Matching lines have equal character histograms after removing at most `max_edits` characters
    from each. A pair is joined only once, on the key where their removed character classes are
    disjoint. It is then filtered on the parities of a finer histogram, of which each edit flips at
    most two.

    Histograms cannot separate lines that differ mainly in character order, such as serial numbers
    in a template. Buckets that would cost more to pair up than to expand into deletion variants
    are joined on those variants instead.
    """
    entries = store(_histogram_keys(texts, max_edits), "histogram-keys")
    estimated_variants = F.pow(F.max("length"), max_edits) / math.factorial(max_edits)
    is_dense = F.count("*") > max_bucket_size + estimated_variants / VARIANTS_PER_PAIR
    buckets = entries.groupBy("key").agg(is_dense.alias("is_dense"))
    dense_keys = store(buckets.filter("is_dense").select("key"), "dense-histograms")
    join_conditions = [
        F.col("a.key") == F.col("b.key"),
        F.col("a.line") < F.col("b.line"),
        F.col("a.taken").bitwiseAND(F.col("b.taken")) == 0,
        F.bit_count(F.col("a.parities").bitwiseXOR(F.col("b.parities")))
        <= 2 * max_edits,
    ]
    if dense_keys.isEmpty():
        return _self_join_pairs(entries, join_conditions)
    dense_texts = texts.join(
        entries.join(dense_keys, "key", "left_semi"), "line", "left_semi"
    )
    sparse_pairs = _self_join_pairs(
        entries.join(dense_keys, "key", "left_anti"), join_conditions
    )
    return sparse_pairs.union(_deletion_pairs(dense_texts, max_edits))


def _histogram_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a `key` for each way to remove up to `max_edits` characters from a line's histogram.

    The character class histogram is hashed as a weighted sum, so removing a character is a
    subtraction. `taken` is a bitmask of the classes that had a character removed.
    """
    rng = random.Random(0)
    weights = [rng.getrandbits(56) for _ in range(CHARACTER_CLASSES)]
    deletions = [
        {
            "weight": sum(weights[n] for n in removed_classes),
            "taken": sum({1 << n for n in removed_classes}),
        }
        for count in range(max_edits + 1)
        for removed_classes in combinations_with_replacement(
            range(CHARACTER_CLASSES), count
        )
    ]

    def add_weight(total: Column, character: Column) -> Column:
        weight = array_literal(weights, "long")[F.ascii(character) % CHARACTER_CLASSES]
        return (total + weight).bitwiseAND(HISTOGRAM_MASK)

    def flip_parity(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", zero + 1, F.ascii(character) % 64)
        )

    characters = F.split("text", "")
    zero = F.lit(0).cast("long")
    histogram, parities = (
        F.aggregate(characters, zero, merge) for merge in (add_weight, flip_parity)
    )
    features = {
        "length": F.length("text"),
        "histogram": histogram,
        "parities": parities,
    }
    return (
        _repartition_lines(texts)
        .withColumns(features)
        .select("line", *features)
        .select(
            "*", F.inline(array_literal(deletions, "struct<weight: long, taken: long>"))
        )
        .withColumn(
            "key", (F.col("histogram") - F.col("weight")).bitwiseAND(HISTOGRAM_MASK)
        )
        .drop("histogram", "weight")
    )


def _deletion_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs of lines that are equal after deleting up to `max_edits` characters from each.

    Deletions are applied left to right, and a deletion at the end of a line is a no-op.
    """
    position = F.col("at")
    variants = _repartition_lines(texts).select("line", "text", F.lit(0).alias("at"))
    for _ in range(max_edits):
        with_positions = variants.withColumn(
            "at", F.explode(F.sequence(position, F.length("text")))
        )
        remaining_text = F.concat(
            F.left("text", position), F.substr("text", position + 2)
        )
        variants = with_positions.withColumn("text", remaining_text)
    keys = variants.select("line", F.xxhash64("text").alias("key"))
    entries = keys.repartition(shuffle_partitions(texts.sparkSession), "key").distinct()
    return _self_join_pairs(
        entries, [F.col("a.key") == F.col("b.key"), F.col("a.line") < F.col("b.line")]
    )


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Spread even a small input over all shuffle partitions, as each line explodes to many rows."""
    return lines.repartition(shuffle_partitions(lines.sparkSession), F.xxhash64("line"))


def _self_join_pairs(entries: DataFrame, conditions: list[Column]) -> DataFrame:
    joined = entries.alias("a").join(entries.hint("merge").alias("b"), conditions)
    id_columns = "a.line", "b.line"
    return joined.select(
        F.least(*id_columns).alias("left"), F.greatest(*id_columns).alias("right")
    )


def _fetch_line_texts(staged: StagedTable, classes: DataFrame) -> DataFrame:
    """Return `line`, `place` and `text` for the given classes, read from the staged documents."""
    annotated_docs = staged.attach(classes.select("place.row", "line", "place"))

    def with_texts(lines: Column) -> Column:
        return F.transform(
            "notes", lambda note: note.withField("text", lines[note.place.line_no])
        )

    line_texts = bind_once(F.split("record.text", "\n"), with_texts)
    return annotated_docs.filter(F.size("notes") > 0).select(F.inline(line_texts))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, distance: Column, max_edits: int
) -> DataFrame:
    """Return the pairs within `max_edits` as `earlier`, `later` and their `distance`."""
    endpoints = [F.struct(f"{side}.place", f"{side}.line") for side in "ab"]
    with_left = pairs.join(texts.alias("a"), F.col("left") == F.col("a.line"))
    with_distance = with_left.join(
        texts.alias("b"), F.col("right") == F.col("b.line")
    ).select(
        F.least(*endpoints).alias("earlier"),
        F.greatest(*endpoints).alias("later"),
        distance.alias("distance"),
    )
    return add_optimizer_barrier(with_distance, "distance").filter(
        F.col("distance") <= max_edits
    )


def _build_line_matches(
    occurrences: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a match record for every line that has an exact or near duplicate."""
    endpoints = links.select(
        F.explode(F.array("earlier.line", "later.line")).alias("line"), "earlier"
    )
    link_stats = endpoints.groupBy("line").agg(
        F.count("*").alias("n_links"), F.min("earlier.place").alias("earliest")
    )
    matched = (
        classes.join(link_stats, "line", "left")
        .fillna({"n_links": 0})
        .filter("n_copies > 1 OR n_links > 0")
        .withColumn("earliest", F.coalesce("earliest", "place"))
    )
    earliest = F.col("earliest")
    lines = occurrences.select("hash", "check", "place.row", "place.line_no")
    return lines.join(matched, ["hash", "check"]).select(
        "row",
        "line_no",
        F.col("place.doc_id").alias("class_doc_id"),
        F.col("place.line_no").alias("class_line_no"),
        "n_copies",
        "n_links",
        earliest.doc_id.alias("earliest_doc_id"),
        earliest.line_no.alias("earliest_line_no"),
        ((lines.row != earliest.row) | (lines.line_no != earliest.line_no)).alias(
            "is_removed"
        ),
    )


def _rebuild_documents(annotated_docs: DataFrame) -> DataFrame:
    """Rebuild each document without its removed lines, using the match records in `notes`."""
    text = F.col("record.text")
    lines = F.col("lines")
    removed = F.col("removed")
    with_lines = annotated_docs.withColumns(
        {"lines": F.split(text, "\n"), "matches": F.sort_array("notes")}
    )
    with_removed = with_lines.withColumn(
        "removed", F.filter("matches", lambda match: match.is_removed).line_no
    )
    retained_slices = F.zip_with(
        F.concat(F.array(F.lit(-1)), removed),
        F.concat(removed, F.array(F.size(lines))),
        lambda prev_removed, next_removed: F.slice(
            lines, prev_removed + 2, next_removed - prev_removed - 1
        ),
    )
    deduplicated_text = F.when(
        F.size(removed) > 0, F.array_join(F.flatten(retained_slices), "\n")
    )
    return add_optimizer_barrier(with_removed, "removed").select(
        "record.doc_id",
        deduplicated_text.otherwise(text).alias("text"),
        F.when(text != "", F.size(lines)).otherwise(0).alias("n_lines"),
        F.size(removed).alias("n_removed"),
        F.aggregate("matches.n_links", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_links"
        ),
        "matches",
    )
