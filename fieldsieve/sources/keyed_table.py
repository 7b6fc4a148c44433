"""A Parquet table that supports upserts and exposes the latest row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators.scale import (
    get_broadcast_limit,
    latest_per_key,
    estimate_table_bytes,
    estimate_row_bytes,
)
from fieldsieve.session import materialize, get_partition_count
from fieldsieve.sources.files import Location
from fieldsieve.sources.versions import (
    Version,
    current_version,
    latest_version,
    new_version,
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each key's current row is the one with the highest `order`.

    This makes merges idempotent and independent of batch order. Keys are hashed into `buckets`
    buckets; the count is fixed by the first merge and defaults to `get_partition_count`.
    The manifest lists each bucket's parts, oldest first. A merge reads and writes only the buckets
    containing its keys, and a bucket is compacted once it has more than `max_parts` parts.
    """

    spark: SparkSession
    folder: str
    keys: list[str]
    order: list[str]
    max_parts: int = 32
    buckets: int | None = None

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        manifest = current_version(self.spark, self.folder).details
        return self._read_buckets(manifest, list(manifest["parts"]))

    def current_rows(
        self, lookup_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, scanning only their buckets.

        Evaluates `lookup_df` twice. If given, only `columns` plus key and order columns are read.
        """
        manifest = current_version(self.spark, self.folder).details
        keys_df = lookup_df.select(*self.keys).distinct()
        bytes_by_bucket = dict(
            keys_df.groupBy(self._bucket(manifest))
            .agg(F.sum(estimate_row_bytes(keys_df)))
            .collect()
        )
        df = self._read_parts(manifest, bytes_by_bucket, slice(None))
        df = df if columns is None else df.select(*self.keys, *self.order, *columns)
        matched_df = df.join(
            _with_join_hint(keys_df, sum(bytes_by_bucket.values())),
            self.keys,
            "left_semi",
        )
        return latest_per_key(matched_df, self.keys, self.order)

    def merge(self, df: DataFrame, journal: DataFrame | None = None) -> None:
        """Upsert `df`, which must have at most one row per key. It is evaluated only once.

        If given, `journal` is committed atomically with the upserted rows.
        """
        with new_version(self.spark, self.folder) as version:
            if previous := latest_version(self.spark, self.folder):
                version.details, df = previous.details, self._news(materialize(df))
            else:
                version.details = {
                    "schema": df.schema.toNullable().toDDL(),
                    "buckets": self.buckets or get_partition_count(self.spark),
                    "parts": {},
                    "journals": [],
                }
            for bucket in self._write(df, version):
                version.details["parts"].setdefault(bucket, []).append(version.name)
            if journal is not None:
                versioned_journal_df = journal.withColumn(
                    "version", F.lit(version.number)
                )
                versioned_journal_df.write.parquet(f"{version.path}/journal")
                version.details["journals"].append(version.name)
        self.compact(self.max_parts)

    def compact(self, max_parts: int = 1) -> None:
        """Compact each bucket with more than `max_parts` parts into a single part."""
        manifest = current_version(self.spark, self.folder).details
        if buckets_to_compact := [
            bucket for bucket, parts in manifest["parts"].items() if parts[max_parts:]
        ]:
            with new_version(self.spark, self.folder) as version:
                version.details = current_version(self.spark, self.folder).details
                for bucket in self._write(
                    self._read_buckets(version.details, buckets_to_compact), version
                ):
                    version.details["parts"][bucket] = [version.name]

    def read_journal(self) -> DataFrame:
        """Return the journal rows from all merges, each with its `version` number."""
        version_names = current_version(self.spark, self.folder).details["journals"]
        if not version_names:
            raise FileNotFoundError(f"No journal has been published in {self.folder}")
        return self.spark.read.parquet(
            *(f"{self.folder}/{name}/journal" for name in version_names)
        )

    def superseded_paths(self) -> list[str]:
        """List parts replaced by compaction. They can be deleted once older readers finish."""
        parts = current_version(self.spark, self.folder).details["parts"]

        def is_superseded(path: str) -> bool:
            version, _, bucket = path.split("/")[-3:]
            return version < parts.get(bucket.partition("=")[2], [""])[0]

        part_paths = Location(self.spark, f"{self.folder}/v*/rows/_bucket=*").matches()
        return list(filter(is_superseded, part_paths))

    def _bucket(self, manifest: dict) -> Column:
        """Compute the bucket ID, hashing keys as strings so a batch's key types don't affect it."""
        string_keys = (F.col(key).cast("string") for key in self.keys)
        return F.pmod(F.xxhash64(*string_keys), F.lit(manifest["buckets"])).cast(
            "string"
        )

    def _news(self, df: DataFrame) -> DataFrame:
        """Keep rows with a new key or higher `order`, so later parts supersede earlier ones."""
        order = F.struct(*self.order)
        stored_order = F.col("_stored_order")
        stored_df = self.current_rows(df, []).select(
            *self.keys, order.alias("_stored_order")
        )
        joined_df = df.join(stored_df, self.keys, "left")
        return joined_df.filter(stored_order.isNull() | (stored_order < order)).drop(
            "_stored_order"
        )

    def _write(self, df: DataFrame, version: Version) -> list[str]:
        """Write `df` partitioned by bucket and return the IDs of the buckets written."""
        output_dir = f"{version.path}/rows"
        bucketed_df = df.withColumn("_bucket", self._bucket(version.details))
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            output_dir
        )
        part_paths = Location(self.spark, f"{output_dir}/_bucket=*").matches()
        return [path.rpartition("=")[2] for path in part_paths]

    def _read_parts(
        self, manifest: dict, buckets: Iterable[str], part_slice: slice
    ) -> DataFrame:
        paths = (
            f"{self.folder}/{name}/rows/_bucket={bucket}"
            for bucket in buckets
            for name in manifest["parts"].get(bucket, [])[part_slice]
        )
        return self.spark.read.schema(manifest["schema"]).parquet(*paths)

    def _read_buckets(self, manifest: dict, buckets: list[str]) -> DataFrame:
        """Read current rows. Base parts are scanned once and shuffled only if updates are large."""
        base_df = self._read_parts(manifest, buckets, slice(1))
        if not any(manifest["parts"][bucket][1:] for bucket in buckets):
            return base_df
        updates_df = self._read_parts(manifest, buckets, slice(1, None))
        keys_df = updates_df.select(*self.keys)
        unchanged_df = base_df.join(
            _with_join_hint(keys_df, estimate_table_bytes(keys_df)),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(
            latest_per_key(updates_df, self.keys, self.order)
        )


def _with_join_hint(keys_df: DataFrame, size_in_bytes: int) -> DataFrame:
    can_broadcast = size_in_bytes <= get_broadcast_limit(keys_df.sparkSession)
    return keys_df.hint("broadcast" if can_broadcast else "merge")
