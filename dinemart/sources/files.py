"""Path utilities for any Hadoop-compatible file system. This module never deletes data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS = "_SUCCESS"


class HadoopPath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, file_system: Any, path: Any):
        self._file_system = file_system
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> HadoopPath:
        """Create a fully qualified `HadoopPath` from a path or URL, which need not exist."""
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_complete(self) -> bool:
        """Check for the `_SUCCESS` marker that `parquet_writer_with_marker` writes on completion."""
        return (self / _SUCCESS).exists()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self) -> HadoopPath:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)
        return self

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`. The target must not exist, but its parent directory must."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


def parquet_writer_with_marker(df: DataFrame) -> DataFrameWriter:
    """Return a Snappy Parquet writer that writes a `_SUCCESS` marker regardless of the cluster default."""
    return (
        df.write.format("parquet")
        .option("compression", "snappy")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
