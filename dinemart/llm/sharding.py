"""Size-balanced sharding that keeps groups intact, using Karmarkar-Karp differencing.

The algorithm is sequential, so it is applied hierarchically. Groups are hashed into bounded-size
buckets (cells), and each cell is partitioned into one bundle per shard. The bundles become the items
of the next level, until few enough remain for a final pass. Large groups skip bundling so that the
bundles can balance them out. One cell per level also skips it, to correct any remaining imbalance.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.operators.joins import skew_join
from dinemart.operators.ordered import with_row_number
from dinemart.operators.ranking import require_positive
from dinemart.session import materialize_as_table

# Target number of items per cell. The final pass handles a few times as many.
CELL_ITEMS = 4096


def shard_documents(
    docs: DataFrame, num_shards: int, group_key: ColumnOrName = "text"
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32` and the zero-based `shard` and `slot` for each row of `docs`.

    `size` is the UTF-8 length of the text plus one separator byte. Null text is treated as empty, so
    its checksum is 0. Rows with the same `group_key`, including null, get consecutive slots in one
    shard, ordered by `doc_id`. A group larger than the average shard size gets its own shard.
    Duplicate rows and rows with a null id are assigned slots like any other row.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    checksum = F.crc32(text)
    doc_stats = materialize_as_table(
        docs.select(
            "doc_id",
            size.alias("size"),
            checksum.alias("text_crc32"),
            F.xxhash64(group_key).alias("item"),
        )
    )
    sharded = skew_join(doc_stats, assign_shards(doc_stats, num_shards), ["item"])
    numbered = with_row_number(
        sharded, ["shard"], ["item", "doc_id", "text_crc32"], "position"
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - 1).alias("slot")
    )


def assign_shards(
    df: DataFrame, num_shards: int, cell_items: int = CELL_ITEMS
) -> DataFrame:
    """Assign each `item` (a long) to a `shard`, balancing the total `size` across shards."""
    return _balance_level(
        df,
        require_positive(num_shards),
        max(cell_items, 8 * num_shards),
        0,
        F.lit(False),
    )


def partition_by_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Return each item's part index, using the largest differencing method. Part 0 is the largest.

    Each item starts as its own partition. The two partitions with the largest spread are repeatedly
    merged, pairing the largest part of one with the smallest of the other, until one remains.
    """
    # Each partition stores only its non-empty parts, as (size, item indices) in descending size order.
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        unpaired = first[: num_parts - len(second)] + second[: num_parts - len(first)]
        paired = map(
            _merge_subsets,
            first[num_parts - len(second) :],
            reversed(second[num_parts - len(first) :]),
        )
        merged = sorted([*unpaired, *paired], key=itemgetter(0), reverse=True)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], index, merged))
    assignments = np.empty(len(sizes), np.int32)
    for part, (_, items) in enumerate(heap[0][2] if heap else []):
        assignments[items] = part
    return assignments


def _merge_subsets(
    one: tuple[int, list[int]], other: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    shorter, longer = sorted([one[1], other[1]], key=len)
    longer.extend(shorter)
    return one[0] + other[0], longer


def _balance_level(
    df: DataFrame, num_shards: int, cell_items: int, level: int, is_reserved: Column
) -> DataFrame:
    """Assign shards recursively. `is_reserved` flags the small items that lower levels left unbundled."""
    items = materialize_as_table(df.groupBy("item").agg(F.sum("size").alias("size")))
    item_count, total_size = items.agg(F.count("*"), F.sum("size")).first()
    if item_count <= (4 + level) * cell_items:
        return _partition_cells(items, F.lit(0), num_shards).select(
            "item", F.col("part").alias("shard")
        )

    cell = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(item_count // cell_items))
    is_reserved = is_reserved | (cell == 0)
    skip_bundling = is_reserved | (F.col("size") > total_size // cell_items)
    bundle = F.xxhash64("cell", "part", F.lit(level)).alias("bundle")
    bundled = _partition_cells(items.filter(~skip_bundling), cell, num_shards).select(
        "item", "size", bundle
    )
    bundled = materialize_as_table(
        bundled.union(items.filter(skip_bundling).select("item", "size", "item"))
    )
    bundle_shards = _balance_level(
        bundled.selectExpr("bundle AS item", "size"),
        num_shards,
        cell_items,
        level + 1,
        is_reserved,
    )
    return bundled.join(
        bundle_shards.withColumnRenamed("item", "bundle"), "bundle"
    ).select("item", "shard")


def _partition_cells(items: DataFrame, cell: Column, num_parts: int) -> DataFrame:
    """Split each cell into balanced parts and return the items with `cell` and `part` columns."""

    def partition_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        return table.append_column(
            "part", [partition_by_differencing(table["size"].to_pylist(), num_parts)]
        )

    by_cell = items.withColumn("cell", cell.cast("long")).groupBy("cell")
    return by_cell.applyInArrow(
        partition_cell, "item long, size long, cell long, part int"
    )
