"""Exact substring deduplication using log-structured suffix arrays.

Each new batch of text gets its own sorted array of sampled suffixes. It is merge-joined against
the existing arrays, the *levels*, and levels of similar size are then compacted. This keeps both
the number of levels and the number of rewrites per suffix logarithmic (Bentley and Saxe, 1980).
All levels share the same bucketing, so joining them needs no shuffle.
Suffixes that are equal up to the sort depth are candidate *matches*; verifying the windows around
them makes the result exact. See `suffixes` for terminology.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.llm import suffixes
from fieldsieve.llm.columns import bytes_of
from fieldsieve.llm.suffixes import ByteWindows, WordWindows
from fieldsieve.llm.tables import (
    StagedTable,
    bucket_count,
    read_bucketed,
    find_duplicate_keys,
    store,
    union_all,
    write_bucketed,
    write_compressed,
)
from fieldsieve.session import overridden, new_scratch_dir
from fieldsieve.sources.versions import current_version, latest_version, new_version

MIN_LENGTH = 400
SORT_DEPTH = 32
WORD_SORT_DEPTH = 8
# A level is compacted with the newer ones unless it is more than this many times their size.
EQUAL_SIZE_RATIO = 1.5
# Matches are verified in cells of this many windows. Only unresolved cells move to the next size.
CELL_SIZES = (128, 16, 1)
# Spark decodes thousands of rows of a row group at once, into memory that it cannot spill. For rows
# as wide as slabs that would be a whole file.
SLAB_FILE_OPTIONS = {"parquet.block.row.count.limit": "16"}
# Keep Arrow batches small: each is copied several times off-heap when sent to Python.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

RUN_COLUMNS = ["row", "anchor", "first", "last"]
LEVEL_SCHEMA = f"suffix binary, {suffixes.RUNS_SCHEMA}"
STAGED_SCHEMA = f"row long, record struct<{suffixes.SLABS_SCHEMA}>, part long"


@dataclass
class Manifest:
    """Index metadata. Paths are relative to the index folder; `levels` maps paths to row counts."""

    min_length: int
    buckets: int
    last_row: int = -1
    arrivals: list[str] = field(default_factory=list)
    levels: dict[str, int] = field(default_factory=dict)
    min_words: int | None = None
    word_levels: dict[str, int] = field(default_factory=dict)

    @property
    def windows(self) -> ByteWindows:
        return ByteWindows(
            self.min_length, depth=min(SORT_DEPTH, (self.min_length + 1) // 2)
        )

    @property
    def word_windows(self) -> WordWindows | None:
        if self.min_words is None:
            return None
        return WordWindows(
            self.min_words, depth=min(WORD_SORT_DEPTH, (self.min_words + 1) // 2)
        )


@dataclass(frozen=True)
class RepeatIndex:
    """An append-only corpus and its suffix arrays, stored in `folder`. Appends are atomic."""

    spark: SparkSession
    folder: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        buckets: int | None = None,
        min_words: int | None = None,
    ) -> RepeatIndex:
        """Create an empty index. `buckets` fixes its parallelism, defaulting to the session's."""
        if min_length < 1:
            raise ValueError("A repeat must be at least one byte long")
        if min_words is not None and min_words < 1:
            raise ValueError("A passage must be at least one word long")
        if latest_version(spark, folder):
            raise FileExistsError(f"{folder} already holds an index")
        with new_version(spark, folder) as version:
            manifest = Manifest(
                min_length, buckets or bucket_count(spark), min_words=min_words
            )
            version.details = asdict(manifest)
        return cls(spark, folder)

    def manifest(self) -> Manifest:
        return Manifest(**current_version(self.spark, self.folder).details)

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Index `docs` in the given number of roughly equal `batches`, sorted one at a time.

        Word suffix rows are narrow, so they are always sorted in a single batch.
        """
        manifest = self.manifest()
        texts = docs.select(
            F.col("doc_id").cast("long"), bytes_of("text").alias("text")
        )
        slabs = texts.mapInArrow(suffixes.pack_slabs, suffixes.SLABS_SCHEMA)
        with overridden(self.spark, SMALL_BATCHES), new_version(
            self.spark, self.folder
        ) as version:
            path = f"{version.path}/slabs"
            buckets = manifest.buckets
            staged = StagedTable.write(
                slabs, path, buckets, manifest.last_row, **SLAB_FILE_OPTIONS
            )
            add_suffixes = partial(self._add_suffixes, manifest, staged)
            add_suffixes(manifest.windows, manifest.levels, version.name, batches)
            if word_windows := manifest.word_windows:
                add_suffixes(
                    word_windows,
                    manifest.word_levels,
                    f"{version.name}/words",
                    batches=1,
                )

            manifest.arrivals.append(version.name)
            last_row = F.greatest(F.max("row"), F.lit(manifest.last_row))
            manifest.last_row = staged.table.agg(last_row).first()[0]
            version.details = asdict(manifest)

    def _add_suffixes(
        self,
        manifest: Manifest,
        staged: StagedTable,
        windows: ByteWindows,
        levels: dict[str, int],
        subdir: str,
        batches: int,
    ) -> None:
        """Add the suffixes of new slabs to `levels`, and write their matches under `subdir`."""
        sampled = staged.table.mapInArrow(
            windows.sample, suffixes.SAMPLED_SUFFIXES_SCHEMA
        )
        sampled = store(sampled, "suffixes")

        matches = [sampled.filter("is_repeated").select(RUN_COLUMNS)]
        for batch in range(batches):
            in_batch = F.col("is_first") & (
                F.pmod(F.hash("row"), F.lit(batches)) == batch
            )
            name = f"{subdir}/level-{batch}"
            matches += self._add_batch(manifest, levels, sampled.filter(in_batch), name)
        write_compressed(
            union_all(matches).distinct(), f"{self.folder}/{subdir}/matches"
        )

    def _add_batch(
        self, manifest: Manifest, levels: dict[str, int], sampled: DataFrame, name: str
    ) -> list[DataFrame]:
        """Write a batch as a new level, compact if needed, and return the newly matched runs."""
        self._write_level(manifest, sampled.select("suffix", *RUN_COLUMNS), name)
        new_level = self._level(manifest, name)
        if not (size := new_level.count()):
            return []

        matches = [
            _merge_scan(
                new_level, new_level.groupBy("suffix").count().filter("count > 1")
            )
        ]
        for level in (self._level(manifest, older_name) for older_name in levels):
            matches += [_merge_scan(new_level, level), _merge_scan(level, new_level)]

        to_compact = [name]
        while levels and min(levels.values()) <= EQUAL_SIZE_RATIO * size:
            older_name, older_size = levels.popitem()
            to_compact.append(older_name)
            size += older_size
        if len(to_compact) > 1:
            name += "-merged"
            paths = (f"{self.folder}/{level}" for level in to_compact)
            self._write_level(
                manifest, self.spark.read.schema(LEVEL_SCHEMA).parquet(*paths), name
            )
        levels[name] = size
        return matches

    def _write_level(self, manifest: Manifest, df: DataFrame, name: str) -> None:
        """Write one sorted array for each bucket."""
        repartitioned = df.repartition(manifest.buckets, "suffix")
        write_bucketed(
            repartitioned, f"{self.folder}/{name}", "suffix", manifest.buckets
        )

    def _level(self, manifest: Manifest, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return read_bucketed(self.spark, path, LEVEL_SCHEMA, "suffix", manifest.buckets)

    def deduplicated(self) -> DataFrame:
        """Return all indexed documents, deduplicated as described in `remove_repeats`."""
        manifest = self.manifest()
        version_paths = [f"{self.folder}/{name}" for name in manifest.arrivals]
        word_windows = manifest.word_windows
        schema = (
            suffixes.TRIMMED_WITH_PASSAGES_SCHEMA
            if word_windows
            else suffixes.TRIMMED_SCHEMA
        )
        if not version_paths:
            return self.spark.createDataFrame([], schema)
        slabs = union_all(
            read_bucketed(
                self.spark, f"{path}/slabs", STAGED_SCHEMA, "part", manifest.buckets
            )
            for path in version_paths
        )
        staged = StagedTable(slabs, manifest.buckets)

        def find_repeats(windows: ByteWindows, name: str) -> DataFrame:
            reader = self.spark.read.schema(suffixes.RUNS_SCHEMA)
            matches = reader.parquet(*(f"{path}/{name}" for path in version_paths))
            matches = matches.distinct() if len(version_paths) > 1 else matches
            with overridden(self.spark, SMALL_BATCHES):
                runs = _repeated_windows(staged, matches, windows)
            return runs.withColumn("width", F.lit(windows.width))

        repeats = find_repeats(manifest.windows, "matches")
        if word_windows:
            repeats = repeats.unionByName(find_repeats(word_windows, "words/matches"))
        return staged.attach(repeats).mapInArrow(
            partial(manifest.windows.trim, word_windows), schema
        )


def _merge_scan(level: DataFrame, other: DataFrame) -> DataFrame:
    """Return the runs of `level` whose suffix is also in `other`, using a sort-merge semi join."""
    return level.join(other.hint("merge"), "suffix", "left_semi").select(RUN_COLUMNS)


def _repeated_windows(
    staged: StagedTable, runs: DataFrame, windows: ByteWindows
) -> DataFrame:
    """Return weighted runs whose weights sum to more than 0 for exactly the repeated windows.

    All windows in a cell repeat if another cell shares its `hull`, and none do if its `core` is
    unique. For unresolved cells, one representative per hull is subdivided, down to single windows
    in the last pass. Each pass weights its runs +1 and its unique cells -1, so duplicates are
    counted without being enumerated.
    """

    def with_weight(cells: DataFrame, weight: int) -> DataFrame:
        return cells.select("row", "first", "last", F.lit(weight).alias("weight"))

    weighted_runs = []
    for size in (
        size for size in CELL_SIZES if size == 1 or 2 * size <= windows.min_length
    ):
        slabs = staged.attach(runs).filter(F.size("notes") > 0)
        cells = slabs.mapInArrow(
            partial(windows.cut_into_cells, size), suffixes.CELLS_SCHEMA
        )
        distinct_cells = cells.groupBy("core", "hull").agg(
            (F.count("*") == 1).alias("is_unique"),
            *(F.first(c).alias(c) for c in RUN_COLUMNS),
        )
        distinct_cells = store(distinct_cells.drop("hull"), "cells")
        weighted_runs += [
            with_weight(runs, 1),
            with_weight(distinct_cells.filter("is_unique"), -1),
        ]
        duplicate_cores = find_duplicate_keys(distinct_cells, "core")
        runs = distinct_cells.join(duplicate_cores, "core", "left_semi").select(
            RUN_COLUMNS
        )
        runs = store(runs, "undecided") if size > 1 else runs
    return union_all(weighted_runs)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans and the `kept` bytes for each row. All
    occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries and are compared by 128 bits of hashes. Spans are
    UTF-8 byte offsets and may split a character.

    A copied paragraph may be too short to remove, or differ in whitespace. With `min_words`, the
    `passages` column lists the maximal runs covered by repeated sequences of that many words,
    removed or not, with `start` and `end` byte offsets into the input and a `words` count. Words
    are delimited by ASCII spaces or control characters, and are compared by 64-bit hashes.

    Null text is treated as empty, and long text is not truncated. Null and duplicate ids have no
    effect, and duplicate rows count as repeats of each other. Empty input returns no rows, and
    extra columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "repeat-index")
    index = RepeatIndex.create(spark, folder, min_length, min_words=min_words)
    index.add(docs, batches)
    with overridden(spark, SMALL_BATCHES):
        return store(index.deduplicated(), "trimmed")
