"""Read-only access to the tables in a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinemart.schemas import (
    ARCHIVE_SCHEMA,
    PARTITION_COLUMN,
    PLACE_DIM,
    TABLE_SCHEMAS,
    USER_ARCHIVE,
    USER_DIM,
    VISIT_FACT,
    Feed,
)
from dinemart.session import apply_defaults
from dinemart.sources.files import HadoopPath
from dinemart.sources.partitioned import PartitionedTable
from dinemart.sources.versioned import VersionedTable, empty_dataframe


class Tables:
    """Reader for the star schema and any feed archives in `data_dir`.

    The directory is either an extract with one `<table>.parquet` per table, or the root of a
    `Warehouse`. Schemas are explicit, so opening a table reads no files for schema inference.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self._folder = HadoopPath.at(spark, data_dir)

    @cached_property
    def places(self) -> DataFrame:
        return self._read(PLACE_DIM)

    @cached_property
    def users(self) -> DataFrame:
        return self._read(USER_DIM)

    @cached_property
    def visits(self) -> DataFrame:
        return self._read(VISIT_FACT)

    def archive(self, feed: Feed) -> DataFrame:
        """Read a feed's archived raw lines: `line_id`, `delivered_at` and `json_line`."""
        return self._parquet(ARCHIVE_SCHEMA, self._folder / f"{feed.name}.parquet")

    def past_user_deliveries(self) -> DataFrame:
        """Read the archive of previously loaded user lines, or return an empty DataFrame if there is none."""
        archive_path = self._folder / f"{USER_ARCHIVE}.parquet"
        return (
            self._parquet(ARCHIVE_SCHEMA, archive_path)
            if archive_path.exists()
            else empty_dataframe(self.spark, ARCHIVE_SCHEMA)
        )

    def _read(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        extract_path = self._folder / f"{table}.parquet"
        warehouse_path = self._folder / table
        if extract_path.exists() or not warehouse_path.exists():
            return self._parquet(schema, extract_path)
        if table == VISIT_FACT:
            return PartitionedTable(
                self.spark, str(warehouse_path), schema, PARTITION_COLUMN
            ).snapshot()
        return self._parquet(
            schema,
            VersionedTable(self.spark, str(warehouse_path)).current() or extract_path,
        )

    def _parquet(self, schema: StructType, path: HadoopPath | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(str(path))
