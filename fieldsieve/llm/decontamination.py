"""Detect verbatim or paraphrased benchmark items in training documents.

Document and item passages are embedded in a shared latent space, and pairs with high cosine
similarity become candidates. A candidate is a leak if the surrounding text contains enough of the
item's words in order, somewhat fewer plus the item's answer, or a long verbatim quote. Items too
short for this are matched exactly, and count only if their explicit answer appears nearby.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.llm.batches import Batches, broadcast_object, chunk_by_bytes
from fieldsieve.llm.columns import text_or_empty
from fieldsieve.llm.latent import (
    LatentSettings,
    LatentSpace,
    fit_latent_space,
    tokenize_lowercase,
)
from fieldsieve.llm.tables import store, union_all
from fieldsieve.llm.words import Tokens, mix64
from fieldsieve.operators.scale import join_lookup, estimate_table_bytes

LEAKS_SCHEMA = (
    "text_hash long, item_id long, cosine double, overlap double, answer_found boolean"
)
LEAK_COLUMNS = [column.split()[0] for column in LEAKS_SCHEMA.split(",")]


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    min_cosine: candidate similarity threshold for a leak that spans a whole passage. It is scaled
        down according to the fraction of a passage covered by the item or its shortest quote.
    min_overlap: minimum IDF-weighted fraction of an item covered by its longest common
        subsequence with the text.
    min_overlap_with_answer: overlap threshold used when the item's answer is also present.
    min_quote_words: matching this many consecutive words is a leak, regardless of item length.
    min_item_words: shorter items can match by chance, so they require an exact match with their
        explicit answer nearby.
    block_bytes: approximate size of each broadcast block of items. Each needs one corpus scan.
    """

    min_cosine: float = 0.55
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_quote_words: int = 16
    min_item_words: int = 8
    block_bytes: int = 8 << 20
    latent: LatentSettings = field(default_factory=LatentSettings)


def common_subsequence_weight(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total word weight of a common subsequence of `item` and `text`."""
    is_equal = item[:, None] == text
    scores = np.zeros(len(text) + 1)
    for word_idx in np.flatnonzero(is_equal.any(axis=1)):
        match_scores = (scores[:-1] + weights[word_idx]) * is_equal[word_idx]
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
    return float(scores[-1])


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram in `words`."""
    hashes = words[: max(len(words) - n + 1, 0)]
    for offset in range(1, n):
        hashes = mix64(hashes) ^ words[offset : offset + len(hashes)]
    return hashes


class BenchmarkMatcher:
    """Match texts against a block of embedded benchmark items."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, settings: LeakSettings
    ) -> None:
        self.settings = settings
        self.ids = items["item_id"].to_pylist()
        self.words = tokenize_lowercase(items["text"].combine_chunks())
        self.answers = tokenize_lowercase(items["answer"].combine_chunks())
        self.weights = space.weights(self.words.hashes)
        self.queries = list(space.embed(self.words))

        lengths = self.words.counts
        coverage = (
            np.minimum(lengths, settings.min_quote_words) / space.settings.passage_words
        )
        thresholds = settings.min_cosine * np.sqrt(np.minimum(coverage, 1))
        is_long = lengths >= settings.min_item_words
        self.min_cosines = np.where(is_long, thresholds, np.inf).astype(np.float32)

        self.short_items: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero(
            ~is_long & (lengths > 0) & (self.answers.counts > 0)
        ).tolist():
            words = self.words.of_text(item)
            key = _ngram_hashes(words, len(words)).item()
            self.short_items.setdefault(len(words), {}).setdefault(key, []).append(item)

    def leaks(self, texts: Tokens, space: LatentSpace) -> Iterator[tuple]:
        """Yield (text index, item id, cosine, overlap, answer found) for each confirmed leak.

        Candidates are checked in descending similarity, and each text-item pair is reported once.
        Short items are matched exactly, so their cosine and overlap are 1.
        """
        confirmed = set()
        ranked_candidates = sorted(
            self._candidates(texts, space), key=itemgetter(3), reverse=True
        )
        for text, item, start, cosine in ranked_candidates:
            if (text, item) in confirmed:
                continue
            length = len(self.words.of_text(item))
            margin = space.settings.passage_words + length // 4
            context = texts.of_text(text)[
                max(start - margin, 0) : start + length + margin
            ]
            if evidence := self._confirm(item, context):
                confirmed.add((text, item))
                yield text, self.ids[item], round(cosine, 4), *evidence
        for text, item, start in self._short_candidates(texts):
            if (text, item) in confirmed:
                continue
            if self._is_answered(
                item, texts.of_text(text), start, space.settings.passage_words
            ):
                confirmed.add((text, item))
                yield text, self.ids[item], 1.0, 1.0, True

    def _short_candidates(self, texts: Tokens) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset) for each n-gram with a short item's hash."""
        for length, items_by_hash in self.short_items.items():
            keys = _ngram_hashes(texts.hashes, length)
            targets = np.sort(np.fromiter(items_by_hash, np.uint64))
            hits = np.flatnonzero(
                targets.take(np.searchsorted(targets, keys), mode="clip") == keys
            )
            text_ids = np.searchsorted(texts.bounds, hits, side="right") - 1
            starts = hits - texts.bounds[text_ids]
            for text, start, key in zip(
                text_ids.tolist(), starts.tolist(), keys[hits].tolist()
            ):
                yield from ((text, item, start) for item in items_by_hash[key])

    def _is_answered(
        self, item: int, text: np.ndarray, start: int, max_gap: int
    ) -> bool:
        """Check for an exact item match at `start` with its answer within `max_gap` words of it.

        The answer may come before or after the item, but does not count if it is only inside it.
        """
        words = self.words.of_text(item)
        answer = self.answers.of_text(item)
        end = start + len(words)
        window_size = max_gap + len(answer)
        windows = (
            text[max(start - window_size, 0) : start],
            text[end : end + window_size],
        )
        is_exact_match = np.array_equal(text[start:end], words)
        return is_exact_match and any(
            answer.tobytes() in window.tobytes() for window in windows
        )

    def _confirm(self, item: int, text: np.ndarray) -> tuple[float, bool] | None:
        """Return (overlap, answer found) if the overlap or a quote confirms a leak, else None."""
        words = self.words.of_text(item)
        weights = self.weights[self.words.span(item)]
        settings = self.settings
        text_bytes = text.tobytes()
        overlap = round(
            common_subsequence_weight(words, weights / weights.sum(), text), 4
        )
        answer_found = self._answer(item).tobytes() in text_bytes
        threshold = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        length = settings.min_quote_words
        quotes = (
            words[i : i + length].tobytes() for i in range(len(words) - length + 1)
        )
        if overlap >= threshold or any(quote in text_bytes for quote in quotes):
            return overlap, answer_found
        return None

    def _candidates(self, texts: Tokens, space: LatentSpace) -> Iterator[tuple]:
        """Yield (text index, item index, estimated word offset of the item, cosine) tuples."""
        for passages in space.embed(texts):
            for queries in self.queries:
                cosines = passages.vectors @ queries.vectors.T
                hits = np.flatnonzero(cosines >= self.min_cosines[queries.owners])
                passage_idx, query_idx = np.divmod(hits, cosines.shape[1])
                yield from zip(
                    passages.owners[passage_idx].tolist(),
                    queries.owners[query_idx].tolist(),
                    (passages.starts[passage_idx] - queries.starts[query_idx]).tolist(),
                    cosines[passage_idx, query_idx].tolist(),
                )

    def _answer(self, item: int) -> np.ndarray:
        """Return the explicit answer, or else the item's last words, as in a completion task."""
        words = self.words.of_text(item)
        answer = self.answers.of_text(item)
        return answer if len(answer) else words[-max(len(words) // 8, 4) :]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one `LEAKS_SCHEMA` row per distinct text hash and leaked benchmark item.

    `benchmark` has `item_id`, `text` and optionally `answer`. Case and punctuation are ignored.
    """
    texts = docs.select(_text_hash().alias("text_hash"), _to_valid_utf8("text"))
    space = fit_latent_space(texts, settings.latent)
    space_bc = broadcast_object(docs.sparkSession, space)

    answer = (
        _to_valid_utf8("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), _to_valid_utf8("text"), answer
    ).distinct()
    num_blocks = estimate_table_bytes(items) // settings.block_bytes + 1
    leak_dfs = []
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        )
        matcher_bc = broadcast_object(
            docs.sparkSession, BenchmarkMatcher(block.toArrow(), space, settings)
        )
        leak_dfs.append(store(_search_corpus(texts, matcher_bc, space_bc), "leaks"))
        matcher_bc.destroy()
    space_bc.destroy()
    evidence_aggs = (F.max(name).alias(name) for name in LEAK_COLUMNS[2:])
    return union_all(leak_dfs).groupBy("text_hash", "item_id").agg(*evidence_aggs)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty("text"))


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(F.col(column).cast("string"))).alias(column)


def _search_corpus(
    texts: DataFrame,
    matcher_bc: Broadcast[BenchmarkMatcher],
    space_bc: Broadcast[LatentSpace],
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                tokens = tokenize_lowercase(batch["text"][chunk])
                if leaks := list(matcher_bc.value.leaks(tokens, space_bc.value)):
                    indices, item_ids, *evidence = map(list, zip(*leaks))
                    keys = [
                        batch["text_hash"][chunk].take(indices),
                        pa.array(item_ids, pa.int64()),
                    ]
                    yield pa.record_batch([*keys, *evidence], names=LEAK_COLUMNS)

    return texts.mapInArrow(search_partition, LEAKS_SCHEMA)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the leaked `item_ids` and the strongest evidence per row.

    The evidence columns `cosine`, `overlap` and `answer_found` are null for clean documents.

    Null and empty texts are clean, and null and empty items match nothing. Long texts and items
    are not truncated. An item with a null id flags the document but is omitted from `item_ids`.
    Duplicate rows and rows with null ids are preserved. Empty input returns no rows, an empty
    benchmark leaves every document clean, and extra columns are ignored.
    """
    by_text = find_leaks(docs, benchmark, settings).groupBy("text_hash")
    leaks = by_text.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in LEAK_COLUMNS[2:]),
    )
    keyed = docs.select("doc_id", _text_hash().alias("text_hash"))
    return keyed.join(store(leaks, "leaks"), "text_hash", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *LEAK_COLUMNS[2:],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, with all columns unchanged."""
    leaks = store(
        find_leaks(docs, benchmark, settings).groupBy("text_hash").count(), "leaks"
    )
    keyed = docs.select(F.struct("*").alias("record"), _text_hash().alias("text_hash"))
    return (
        join_lookup(keyed, leaks, "text_hash", "left")
        .filter("count IS NULL")
        .select("record.*")
    )
