"""A versioned Parquet table in which every write is a full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinemart.sources.files import HadoopPath, parquet_writer_with_marker


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class VersionedTable:
    """A table that writes each version to a new numbered directory and reads the latest complete one.

    This lets a new version be derived from the previous one, and neither failed writes nor new versions
    affect running queries. Old versions remain until the storage retention policy deletes them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopPath.at(spark, location)

    def current(self) -> str | None:
        """Return the path of the latest complete version, or None if there is none."""
        versions = (self._folder / name for name in reversed(self._folder.names()))
        return next(
            (str(version) for version in versions if version.is_complete()), None
        )

    def read(self, version: str | None = None) -> DataFrame:
        """Read a version by its directory name, defaulting to the current version."""
        path = str(self._folder / version) if version else self.current()
        if path is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame) -> str:
        """Write `df` as the next version and return its path."""
        version_numbers = [int(name.removeprefix("v")) for name in self._folder.names()]
        path = str(self._folder / f"v{max(version_numbers, default=0) + 1:09d}")
        parquet_writer_with_marker(df).save(path)
        return path
