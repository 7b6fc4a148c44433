"""A two-level capture index: sorted lines in compressed blocks, with sparse block directories.

Lines are range-partitioned into sorted shards. Each shard is a file with one gzip member per block,
plus a directory file listing each block's first key and byte range. A lookup binary-searches the
shard list, then the shard's directory, then reads the matching block and binary-searches its lines.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from fieldsieve.llm.tables import shuffle_partitions, store
from fieldsieve.llm.warc_format import compress, decompress, new_file, open_file
from fieldsieve.operators.scale import map_rows

BLOCK_LINES = 256
# Directory keys are truncated to this length. Longer prefixes are resolved within the blocks.
DIRECTORY_KEY_LENGTH = 256
ABOVE_PRINTABLE = "\x7f"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in `folder`. `shards` holds each shard's (first key, name), sorted by key."""

    folder: str
    shards: Sequence[Sequence[str]]

    @classmethod
    def write(
        cls, lines: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> CaptureIndex:
        """Index the `line` column, which must be printable ASCII. The input is scanned twice."""

        def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
            lines = map(itemgetter("line"), rows)
            if not (block := list(islice(lines, block_lines))):
                return
            name = uuid.uuid4().hex
            first_key = block[0][:DIRECTORY_KEY_LENGTH]
            directory = []
            with new_file(f"{folder}/{name}.cdx.gz") as shard:
                while block:
                    offset, length = shard.tell(), shard.write(
                        compress(_encode_lines(block))
                    )
                    directory.append(
                        f"{block[0][:DIRECTORY_KEY_LENGTH]}\t{offset}\t{length}"
                    )
                    block = list(islice(lines, block_lines))
            with new_file(f"{folder}/{name}.idx") as file:
                file.write(_encode_lines(directory))
            yield {"first": first_key, "name": name}

        shards = map_rows(
            _sort_by_range(lines, "line"), write_shard, "first string, name string"
        )
        return cls(folder, sorted(map(tuple, shards.collect())))

    def search(self, prefixes: DataFrame) -> DataFrame:
        """For each distinct `prefix`, return every `line` that starts with it.

        Reads are repartitioned by block, so a prefix with many matches is spread across tasks.
        """
        queries = _sort_by_range(
            store(prefixes.select("prefix").distinct(), "prefixes"), "prefix"
        )
        schema = "prefix string, shard string, offset long, length long"
        blocks = (
            map_rows(queries, self._find_blocks, schema)
            .repartition(shuffle_partitions(prefixes.sparkSession), "shard", "offset")
            .sortWithinPartitions("shard", "offset")
        )
        return map_rows(blocks, self._find_lines, "prefix string, line string")

    def _find_blocks(self, rows: Iterator[dict]) -> Iterator[dict]:
        get_directory = lru_cache(maxsize=4)(self._read_directory)
        shard_keys = [first_key for first_key, _ in self.shards]
        for prefix in map(itemgetter("prefix"), rows):
            for _, shard in self.shards[_partitions_for_prefix(prefix, shard_keys)]:
                block_keys, byte_ranges = get_directory(shard)
                for offset, length in byte_ranges[
                    _partitions_for_prefix(prefix, block_keys)
                ]:
                    yield {
                        "prefix": prefix,
                        "shard": shard,
                        "offset": offset,
                        "length": length,
                    }

    def _read_directory(self, shard: str) -> tuple[list[str], list[tuple[int, int]]]:
        with open_file(f"{self.folder}/{shard}.idx") as file:
            entries = [entry.split("\t") for entry in file.read().decode().splitlines()]
        return [key for key, _, _ in entries], [
            (int(pos), int(size)) for _, pos, size in entries
        ]

    def _find_lines(self, rows: Iterator[dict]) -> Iterator[dict]:
        by_block = groupby(rows, itemgetter("shard", "offset", "length"))
        for (shard, offset, length), group in by_block:
            with open_file(f"{self.folder}/{shard}.cdx.gz") as file:
                lines = decompress(file.read_at(length, offset)).decode().splitlines()
            for prefix in map(itemgetter("prefix"), group):
                for line in lines[_prefix_range(prefix, lines)]:
                    yield {"prefix": prefix, "line": line}


def _sort_by_range(df: DataFrame, column: str) -> DataFrame:
    partitioned = df.select(column).repartitionByRange(
        shuffle_partitions(df.sparkSession), column
    )
    return partitioned.sortWithinPartitions(column)


def _encode_lines(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _prefix_range(prefix: str, keys: list[str]) -> slice:
    return slice(bisect_left(keys, prefix), bisect_left(keys, prefix + ABOVE_PRINTABLE))


def _partitions_for_prefix(prefix: str, first_keys: list[str]) -> slice:
    """Return the slice of partitions whose first key starts with `prefix`, plus the one before."""
    matches = _prefix_range(prefix[:DIRECTORY_KEY_LENGTH], first_keys)
    return slice(max(matches.start - 1, 0), matches.stop)
