"""A day-partitioned Parquet table with incremental appends and partition overwrites."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinemart.operators.joins import skew_join
from dinemart.sources.files import HadoopPath, parquet_writer_with_marker

# Maximum number of partitions per filter, SQL statement or batch of file moves.
PARTITIONS_AT_ONCE = 500

_PARALLEL_MOVES = 16

_APPEND = "append"
_REPLACE = "replace"


def rebalance_by_partition(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows for a partitioned write, so small partitions get one file and large ones get several."""
    return rows.hint("rebalance", partition_col)


def prune_partitions(
    table: DataFrame, rows: DataFrame, partition_col: str
) -> DataFrame:
    """Filter `table` to the partitions present in `rows`.

    Uses an IN filter for partition pruning, or a semi join above `PARTITIONS_AT_ONCE` partitions.
    Values are collected as strings because dates like 0001-01-01 do not round-trip through Python.
    """
    partition_str = F.col(partition_col).cast("string")
    values = [
        value
        for (value,) in rows.select(partition_str)
        .distinct()
        .take(PARTITIONS_AT_ONCE + 1)
    ]
    if len(values) > PARTITIONS_AT_ONCE:
        return _join_on_partition(table, rows, partition_col, "left_semi")
    in_partitions = partition_str.isin([value for value in values if value is not None])
    return table.filter(
        in_partitions | partition_str.isNull() if None in values else in_partitions
    )


class PartitionedTable:
    """A partitioned table that commits each labelled write exactly once, even across job restarts.

    Each write is fully staged under `pending/` before it is moved into `data/`. Interrupted commits
    are completed before the writer next uses the table. The remaining staging directory, including
    any overwritten partitions, is kept under `applied/` as the commit record. Concurrent writers
    are not supported. The `announce` callback receives the names of the partition directories
    after they are moved in, but before the write is marked as committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition: str,
        announce: Callable[[Sequence[str]], None] = lambda partition_names: None,
    ):
        self.spark = spark
        self.partition = partition
        self._schema = schema
        self._announce = announce
        table_dir = HadoopPath.at(spark, location)
        self._data = table_dir / "data"
        self._pending = table_dir / "pending"
        self._applied = table_dir / "applied"
        if not self._data.exists():
            self._data.make()

    @property
    def path(self) -> str:
        """The directory containing the partitions, for external readers."""
        return str(self._data)

    def read(self) -> DataFrame:
        """Commit pending writes and read the table. Only the table's writer should call this."""
        self.finish_pending()
        return self._rows_in(self._data)

    def snapshot(self) -> DataFrame:
        """Read the table without moving any files. Fully staged writes are read from their staging directories."""
        rows = self._rows_in(self._data)
        for staging_dir, _, mode in self._written_changes():
            staged_df = self._rows_in(staging_dir)
            retained_df = (
                _join_on_partition(rows, staged_df, self.partition, "left_anti")
                if mode == _REPLACE
                else rows
            )
            rows = retained_df.unionByName(staged_df)
        return rows

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions present in `rows`."""
        return prune_partitions(self.read(), rows, self.partition)

    def partitions(self) -> list[str]:
        """List the partition directory names, e.g. `visitdt=2020-05-10`."""
        return self._data.names()

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed writes."""
        self.finish_pending()
        return self._applied.names()

    def append(self, rows: DataFrame, label: str) -> None:
        """Append `rows`, unless `label` has already been committed."""
        self._change(rows, label, _APPEND)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the partitions present in `rows`, unless `label` has already been committed."""
        self._change(rows, label, _REPLACE)

    def finish_pending(self) -> None:
        """Commit all fully staged writes, moving their files in parallel."""
        for staging_dir, label, mode in self._written_changes():
            with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                for partition_names in batched(staging_dir.names(), PARTITIONS_AT_ONCE):
                    moves = chain.from_iterable(
                        pool.map(
                            partial(self._make_way, staging_dir, mode), partition_names
                        )
                    )
                    list(pool.map(lambda move: HadoopPath.move_to(*move), moves))
                    self._announce(partition_names)
            staging_dir.move_to(self._applied.make() / label)

    def _rows_in(self, directory: HadoopPath) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(str(directory))

    def _written_changes(self) -> list[tuple[HadoopPath, str, str]]:
        """Return the staging directory, label and mode of each fully staged but uncommitted write."""
        pending_writes = (
            (self._pending / name, *name.split(".")[:2])
            for name in self._pending.names()
        )
        return [write for write in pending_writes if write[0].is_complete()]

    def _change(self, rows: DataFrame, label: str, mode: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a label is made of letters, digits, '_' and '-', got {label!r}"
            )
        self.finish_pending()
        if (self._applied / label).exists():
            return
        staging_dir = self._pending / f"{label}.{mode}.{uuid.uuid4().hex}"
        parquet_writer_with_marker(
            rebalance_by_partition(rows, self.partition)
        ).partitionBy(self.partition).save(str(staging_dir))
        self.finish_pending()

    def _make_way(
        self, staging_dir: HadoopPath, mode: str, day: str
    ) -> list[tuple[HadoopPath, HadoopPath]]:
        """Return the (source, target) moves for a staged partition, first archiving any partition it overwrites."""
        source_dir = staging_dir / day
        target_dir = self._data / day
        if target_dir.exists():
            if mode == _APPEND:
                return [
                    (source_dir / file_name, target_dir / file_name)
                    for file_name in source_dir.names()
                ]
            target_dir.move_to((staging_dir / "_replaced").make() / day)
        return [(source_dir, target_dir)]


def _join_on_partition(
    table: DataFrame, rows: DataFrame, partition_col: str, how: str
) -> DataFrame:
    """Join `table` to the distinct partitions of `rows`. The join key is wrapped in a struct to make it null-safe."""
    join_key = F.struct(partition_col).alias("_partition")
    return skew_join(
        table.select("*", join_key),
        rows.select(join_key).distinct(),
        ["_partition"],
        how,
    ).drop("_partition")
