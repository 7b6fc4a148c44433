"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """The absolute path with its file system, which means the same on every machine."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def total_bytes(self) -> int:
        """Return the total size of all paths matching this glob, including directory contents."""
        statuses = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def matches(self) -> list[str]:
        """Return the paths matching this glob."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path matching this glob in name order, or None if nothing matches."""
        statuses = self._files.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def files(self) -> dict[str, int]:
        """Return file sizes by path for this glob, recursing into matching directories."""
        sizes = {}
        pending = list(self._files.globStatus(self._path) or [])
        while pending:
            if (status := pending.pop()).isDirectory():
                pending += self._files.listStatus(status.getPath())
            else:
                sizes[status.getPath().toString()] = status.getLen()
        return sizes

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target`, which must not exist."""
        in_stream = self._files.open(self._path)
        out_stream = target._files.create(target._path, False)
        try:
            in_stream.transferTo(out_stream)
        finally:
            in_stream.close()
            out_stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Another writer has already created {target._path}")
