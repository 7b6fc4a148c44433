"""Executor-side suffix sampling and span removal for suffix-array deduplication.

A *slab* is a concatenation of whole documents, stored as one row. A *window* is a substring of
`min_length` bytes within one document. Its *anchor* is its minimizer: of the positions with at
least `depth` bytes left in the window, the one whose leading bytes have the smallest hash. Equal
windows therefore have equal suffixes at their anchors, and only anchored suffixes need sorting
(Grabowski and Raniszewski, 2015). A *run* is a sequence of consecutive windows that share an
anchor, with start offsets from `first` to `last`. `WordWindows` uses words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash

from fieldsieve.llm.batches import (
    Batches,
    concat_text_bytes,
    sliding_uint64,
    chunk_by_bytes,
    positions_within_groups,
)
from fieldsieve.llm.words import LOW_BYTE_MASKS, mix64, tokenize_on_whitespace

# Larger rows would be allocated outside the JVM's young generation and grow the heap.
SLAB_BYTES = 1 << 18
WINDOW_BATCH_SIZE = 1 << 15
SUFFIX_BATCH_SIZE = 1 << 17
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

SLABS_SCHEMA = "doc_ids array<long>, ends array<long>, text binary"
RUNS_SCHEMA = "row long, anchor int, first int, last int"
SAMPLED_SUFFIXES_SCHEMA = (
    f"{RUNS_SCHEMA}, suffix binary, is_first boolean, is_repeated boolean"
)
CELLS_SCHEMA = f"{RUNS_SCHEMA}, core long, hull long"
TRIMMED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
TRIMMED_WITH_PASSAGES_SCHEMA = (
    f"{TRIMMED_SCHEMA}, passages array<struct<start: long, end: long, words: long>>"
)
PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "words": pa.int64()})
)


def pack_slabs(batches: Batches) -> Batches:
    """Pack rows of `doc_id` and `text` into slabs with `SLABS_SCHEMA`."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], SLAB_BYTES):
            text, bounds = concat_text_bytes(batch["text"][chunk])
            doc_ids = pa.array(
                [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"doc_ids": doc_ids, "ends": [bounds[1:]], "text": [text]}
            )


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `min_length` bytes, with anchored suffixes sorted to `depth` bytes."""

    min_length: int
    depth: int
    width: ClassVar[int] = 1

    def symbols(self, text: bytes, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return a slab as `width`-byte symbols, with its document end offsets in symbols."""
        return text, ends

    def runs(self, text: bytes, ends: np.ndarray) -> np.ndarray:
        """Return a (3, n) array of the anchor, first window and last window of a slab's runs."""
        grams = sliding_uint64(text)
        num_windows = len(text) - self.min_length + 1
        changes = [np.empty((2, 0), np.int64)]
        prev_anchor = -1
        for start in range(0, num_windows, WINDOW_BATCH_SIZE):
            stop = min(start + WINDOW_BATCH_SIZE, num_windows)
            anchors = start + self._minimizers(
                grams[start : stop + self.min_length - self.depth]
            )
            for end in (
                ends[slice(*np.searchsorted(ends, [start, stop + self.min_length]))]
                - start
            ):
                anchors[max(end - self.min_length + 1, 0) : end] = -1
            run_starts = np.flatnonzero(np.diff(anchors, prepend=prev_anchor))
            changes.append(np.stack([anchors[run_starts], start + run_starts]))
            prev_anchor = anchors[-1]
        anchors, run_starts = np.concatenate(changes, axis=1)
        return np.stack(
            [anchors, run_starts, np.append(run_starts, num_windows)[1:] - 1]
        )[:, anchors >= 0]

    def _minimizers(self, grams: np.ndarray) -> np.ndarray:
        """Return the leftmost position of each window's minimum hash, using range doubling."""
        hashes = mix64(grams & LOW_BYTE_MASKS[min(self.depth, 8)])
        minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(grams), dtype=np.uint64)
        range_size = 1
        num_candidates = self.min_length - self.depth + 1
        while step := min(range_size, num_candidates - range_size):
            minima = np.minimum(minima[:-step], minima[step:])
            range_size += step
        return (minima & LOW_32_BITS_MASK).view(np.int64)

    def sample(self, batches: Batches) -> Batches:
        """Sample the anchored suffixes of staged slabs, yielding `SAMPLED_SUFFIXES_SCHEMA` rows.

        Duplicates are flagged within each batch of about `SUFFIX_BATCH_SIZE` suffixes, so only the
        first needs indexing and a passage shared by most documents does not skew the index.
        """
        buffer, num_buffered = [], 0
        for batch in batches:
            for row, text, ends, _ in _iter_slabs(batch):
                symbols, ends = self.symbols(text, ends)
                text = symbols[self.width - 1 :: self.width]
                runs = self.runs(text, ends)
                suffixes = [
                    text[anchor : anchor + self.depth] for anchor in runs[0].tolist()
                ]
                buffer.append(
                    _build_runs_batch(
                        row, *runs, suffix=pa.array(suffixes, pa.binary())
                    )
                )
                num_buffered += len(suffixes)
                if num_buffered >= SUFFIX_BATCH_SIZE:
                    yield _flag_repeated_suffixes(pa.concat_batches(buffer))
                    buffer, num_buffered = [], 0
        if buffer:
            yield _flag_repeated_suffixes(pa.concat_batches(buffer))

    def cut_into_cells(self, size: int, batches: Batches) -> Batches:
        """Split the runs in each slab's `notes` into `CELLS_SCHEMA` rows of at most `size` windows.

        Cell boundaries lie at fixed distances from the anchor. `core` hashes the bytes shared by
        all windows at those distances, so equal windows fall in cells with equal cores. `hull`
        hashes all bytes of the cell's windows, so cells with equal hulls have equal windows.
        """
        for batch in batches:
            for row, text, ends, slab in _iter_slabs(batch):
                symbols, _ = self.symbols(text, ends)
                anchor, first, last = _annotation_arrays(
                    slab, "anchor", "first", "last"
                )
                cell_counts = (anchor - first) // size - (anchor - last) // size + 1
                anchor, first, last = np.repeat(
                    [anchor, first, last], cell_counts, axis=1
                )
                distance = (
                    (anchor - last) // size + positions_within_groups(cell_counts)
                ) * size
                max_start = anchor - distance
                min_start = anchor - distance - size + 1
                first = np.maximum(first, min_start)
                last = np.minimum(last, max_start)
                core = _hash_ranges(
                    symbols,
                    self.width,
                    max_start,
                    min_start + self.min_length,
                    distance,
                )
                hull = _hash_ranges(
                    symbols, self.width, first, last + self.min_length, distance + 1
                )
                yield _build_runs_batch(row, anchor, first, last, core=core, hull=hull)

    def trim(self, words: WordWindows | None, batches: Batches) -> Batches:
        """Remove duplicate spans from each slab's documents, yielding `TRIMMED_SCHEMA` rows.

        Each slab's `notes` holds weighted runs, whose `width` distinguishes byte and word windows.
        A window is removed if the runs containing it have a positive total weight. If `words` is
        given, the output has `TRIMMED_WITH_PASSAGES_SCHEMA`.
        """
        for batch in batches:
            for _, text, ends, slab in _iter_slabs(batch):
                starts = np.append(0, ends[:-1]).tolist()
                removed_spans: list[list[tuple[int, int]]] = [[] for _ in starts]
                for doc, start, end in self._covered(ends, slab):
                    removed_spans[doc].append((start - starts[doc], end - starts[doc]))
                texts = (text[start:end] for start, end in zip(starts, ends))
                columns = {
                    "doc_id": slab["record"]["doc_ids"].values,
                    "n_bytes": ends - starts,
                    "removed": pa.array(removed_spans, SPANS_ARROW_TYPE),
                    "kept": pa.array(
                        map(_remove_spans, texts, removed_spans), pa.binary()
                    ),
                }
                if words:
                    columns["passages"] = words.passages(text, ends, slab)
                yield pa.record_batch(columns)

    def _covered(self, ends: np.ndarray, slab: pa.StructScalar) -> list[list[int]]:
        """Merge duplicate windows into maximal [document index, start, end] symbol spans."""
        width, *runs = _annotation_arrays(slab, "width", "first", "last", "weight")
        first, last, weight = (values[width == self.width] for values in runs)
        endpoints, inverse = np.unique(np.append(first, last + 1), return_inverse=True)
        removed = np.flatnonzero(
            np.bincount(inverse, np.append(weight, -weight)).cumsum() > 0
        )
        start = endpoints[removed]
        end = endpoints[removed + 1] - 1 + self.min_length
        doc = np.searchsorted(ends, start, side="right")
        is_new_span = (np.diff(doc, prepend=-1) > 0) | (start > np.roll(end, 1))
        return np.column_stack(
            [doc[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]]
        ).tolist()


@dataclass(frozen=True)
class WordWindows(ByteWindows):
    """Sliding windows of `min_length` words, ignoring whitespace differences.

    Each word's symbol is its hash. Suffixes are sorted on one byte per hash, while cells compare
    full hashes.
    """

    width: ClassVar[int] = 8

    def symbols(self, text: bytes, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        hashes, word_starts, _ = tokenize_on_whitespace(text, ends)
        return hashes.tobytes(), np.searchsorted(word_starts, ends)

    def passages(
        self, text: bytes, ends: np.ndarray, slab: pa.StructScalar
    ) -> pa.Array:
        """Return each document's maximal spans of duplicate windows as `PASSAGES_ARROW_TYPE`."""
        _, word_starts, word_ends = tokenize_on_whitespace(text, ends)
        starts = np.append(0, ends[:-1])
        passages: list[list[tuple[int, int, int]]] = [[] for _ in starts]
        for doc, first, stop in self._covered(np.searchsorted(word_starts, ends), slab):
            start = word_starts[first] - starts[doc]
            end = word_ends[stop - 1] - starts[doc]
            passages[doc].append((start, end, stop - first))
        return pa.array(passages, PASSAGES_ARROW_TYPE)


def _iter_slabs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, np.ndarray, pa.StructScalar]]:
    for slab in batch.to_struct_array():
        record = slab["record"]
        yield slab["row"].as_py(), record["text"].as_py(), record[
            "ends"
        ].values.to_numpy(), slab


def _flag_repeated_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
    codes = batch["suffix"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    flagged = batch.append_column(
        "is_first", pa.array(first_idx[codes] == np.arange(len(codes)))
    )
    return flagged.append_column("is_repeated", pa.array(counts[codes] > 1))


def _annotation_arrays(slab: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [
        slab["notes"].values.field(name).to_numpy().astype(np.int64) for name in names
    ]


def _build_runs_batch(
    row: int,
    anchor: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    **extra_columns: object,
) -> pa.RecordBatch:
    positions = {"anchor": anchor, "first": first, "last": last}
    columns = {name: values.astype(np.int32) for name, values in positions.items()}
    return pa.record_batch(
        {"row": np.full(len(anchor), row), **columns, **extra_columns}
    )


def _hash_ranges(
    symbols: bytes, width: int, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    spans = zip((starts * width).tolist(), (ends * width).tolist())
    substrings = (symbols[start:end] for start, end in spans)
    digests = map(xxhash.xxh3_64_intdigest, substrings, seeds.tolist())
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
