"""Atomic, versioned publishing of models, reports and tables. Nothing is ever deleted.

Each run writes to a new subdirectory and then publishes a small manifest that points to it::

    folder/v00000002-1f0c9a7e/...
    folder/_versions/00000002.json

Readers resolve the latest manifest, so a rerun replaces the visible data, a failed run has no
effect on it, and jobs still reading an older version are unaffected. Cleanup of old versions is
left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.sources.files import Location


@dataclass
class Version:
    """A snapshot of a versioned folder. `details` holds small, writer-defined metadata."""

    folder: str
    number: int
    name: str
    details: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"


def latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest published version of `folder`, or None if there is none."""
    manifest_path = Location(spark, f"{folder}/_versions/*.json").last_match()
    if manifest_path is None:
        return None
    return Version(folder, **json.loads(Location(spark, manifest_path).read_text()))


def current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version of `folder`, or raise FileNotFoundError."""
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield a new version to write to, and publish it if the block exits without an error."""
    previous = latest_version(spark, folder)
    number = previous.number + 1 if previous else 1
    version = Version(folder, number, f"v{number:08d}-{uuid.uuid4().hex[:8]}")
    yield version
    manifest = {"number": number, "name": version.name, "details": version.details}
    staged_manifest = Location(spark, f"{version.path}/_manifest")
    staged_manifest.write_text(json.dumps(manifest, ensure_ascii=False, indent=2))
    staged_manifest.rename_to(Location(spark, f"{folder}/_versions/{number:08d}.json"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new `path` and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as a new version of `folder` and return a DataFrame that reads it back."""
    with new_version(df.sparkSession, folder) as version:
        return write_table(df, version.path)
