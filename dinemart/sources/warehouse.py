"""The star schema as three catalog tables under one root directory."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dinemart.schemas import (
    PARTITION_COLUMN,
    PLACE_DIM,
    TABLE_SCHEMAS,
    USER_DIM,
    VISIT_FACT,
)
from dinemart.session import apply_defaults, new_scratch_path
from dinemart.sources.files import HadoopPath
from dinemart.sources.partitioned import (
    PARTITIONS_AT_ONCE,
    PartitionedTable,
    rebalance_by_partition,
)
from dinemart.sources.versioned import VersionedTable, empty_dataframe


class Warehouse:
    """Manages the `place_dim`, `user_dim` and `visit_fact` tables of one database.

    Initialization creates missing objects and never drops existing ones. All state is stored under
    `root`, so a new session can restore the tables without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "dinemart"):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = apply_defaults(spark)
        self.root = HadoopPath.at(spark, root)
        self.database = database

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_literal(self.root)}"
        )
        db_location = HadoopPath.at(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        if str(db_location) != str(self.root):
            raise ValueError(
                f"database {database} lies at {db_location}, not at {self.root}"
            )
        self._open_dimension(PLACE_DIM)
        self._open_dimension(USER_DIM)
        self._open_fact()

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for working on copies of the data."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"dinemart_{uuid.uuid4().hex}"
        )

    @property
    def places(self) -> DataFrame:
        return self.table(PLACE_DIM)

    @property
    def users(self) -> DataFrame:
        return self.table(USER_DIM)

    @property
    def visits(self) -> DataFrame:
        self._fact().finish_pending()
        return self.table(VISIT_FACT)

    def table(self, table: str) -> DataFrame:
        """Read a catalog table by name."""
        return self.spark.table(self._name(table))

    def dimension_files(self, table: str) -> DataFrame:
        """Read a dimension directly from its files, including any private columns written by a load."""
        return self._versions(table).read()

    def visit_files(self) -> DataFrame:
        """List each fact file's `visitdt`, `file_name`, `file_size` and `file_modification_time` without opening it."""
        fact = self._fact()
        fact.finish_pending()
        schema = f"path string, modificationTime timestamp, length bigint, content binary, {PARTITION_COLUMN} string"
        files_df = self.spark.read.format("binaryFile").schema(schema).load(fact.path)
        metadata_cols = (
            f"_metadata.file_{suffix}"
            for suffix in ("name", "size", "modification_time")
        )
        return files_df.select(PARTITION_COLUMN, *metadata_cols)

    def replace_dimension(
        self, table: str, df: DataFrame, private: Sequence[str] = ()
    ) -> None:
        """Write `df` as a new version, and update the table location only after the write completes.

        The `private` columns are written to the files but are not part of the catalog schema.
        """
        path = self._versions(table).write(self._conform(table, df, private))
        self._point(table, path)

    def append_visits(self, df: DataFrame, label: str | None = None) -> None:
        """Append to the fact table. Passing a `label` makes the call idempotent."""
        df = self._conform(VISIT_FACT, df)
        if label is None:
            self._fact().finish_pending()
            rebalance_by_partition(df, PARTITION_COLUMN).write.insertInto(
                self._name(VISIT_FACT)
            )
        else:
            self._fact().append(df, label)

    def replace_visit_dates(self, df: DataFrame, label: str) -> None:
        """Overwrite the date partitions present in `df`, leaving other partitions unchanged."""
        self._fact().replace(self._conform(VISIT_FACT, df), label)

    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        """Add any `fields` missing from the table schema. The new columns are null for existing rows."""
        schema = self.table(table).schema
        missing_fields = [field for field in fields if field.name not in schema.names]
        if missing_fields:
            previously_added = [
                field
                for field in schema
                if field.name not in TABLE_SCHEMAS[table].names
            ]
            self._added_columns(table).write(
                empty_dataframe(
                    self.spark, StructType(previously_added + missing_fields)
                )
            )
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )

    def describe(self, tables: Sequence[str] = tuple(TABLE_SCHEMAS)) -> DataFrame:
        """Return one row per column with its data type, position, partition flag, row count and null count."""
        return reduce(DataFrame.union, map(self._describe, tables))

    def _describe(self, table: str) -> DataFrame:
        df = self.table(table)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._name(table)} AS JSON").first()[0]
        )
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(position).alias("position"),
                F.lit(name in metadata.get("partition_columns", [])).alias(
                    "is_partition"
                ),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline_outer("columns")
        )

    def _open_dimension(self, table: str) -> None:
        versioned_table = self._versions(table)
        path = versioned_table.current() or versioned_table.write(
            empty_dataframe(self.spark, TABLE_SCHEMAS[table])
        )
        self._declare(table, path)
        self._point(table, path)

    def _open_fact(self) -> None:
        fact = self._fact()
        self._declare(VISIT_FACT, fact.path, f"PARTITIONED BY ({PARTITION_COLUMN})")
        fact.finish_pending()
        for partition_names in batched(fact.partitions(), PARTITIONS_AT_ONCE):
            self._register_partitions(partition_names)

    def _declare(self, table: str, path: str, partition_clause: str = "") -> None:
        added_columns = self._added_columns(table)
        schema = StructType(
            [
                *TABLE_SCHEMAS[table],
                *(added_columns.read().schema if added_columns.current() else []),
            ]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema.toDDL()}) "
            f"USING parquet OPTIONS (compression 'snappy') {partition_clause} LOCATION {_quote_literal(path)}"
        )

    def _point(self, table: str, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET LOCATION {_quote_literal(path)}"
        )

    def _register_partitions(self, partition_names: Sequence[str]) -> None:
        """Add partitions to the catalog explicitly, since MSCK REPAIR TABLE would list every file in the table."""
        dates = (unquote(name.partition("=")[2]) for name in partition_names)
        specs = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {_quote_literal(date)})" for date in dates
        )
        self.spark.sql(
            f"ALTER TABLE {self._name(VISIT_FACT)} ADD IF NOT EXISTS {specs}"
        )

    def _conform(
        self, table: str, df: DataFrame, private: Sequence[str] = ()
    ) -> DataFrame:
        """Cast and reorder `df` to match the table schema by name. Only columns from `add_columns` may be missing."""
        required_cols = {*TABLE_SCHEMAS[table].names, *df.columns}
        columns = [
            (F.col(f.name) if f.name in required_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in self.table(table).schema
        ]
        return df.select(*columns, *private)

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _versions(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, str(self.root / table))

    def _added_columns(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, str(self.root / "added_columns" / table))

    def _fact(self) -> PartitionedTable:
        location = str(self.root / VISIT_FACT)
        schema = TABLE_SCHEMAS[VISIT_FACT]
        return PartitionedTable(
            self.spark, location, schema, PARTITION_COLUMN, self._register_partitions
        )


def _quote_literal(value: HadoopPath | str) -> str:
    """Quote a SQL literal for statements that cannot be parameterized. Escaping `{` prevents variable substitution."""
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", str(value))
    return f"'{escaped}'"
