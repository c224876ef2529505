"""Exactly-once table writes from a stream using `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def foreach_batch_writer(
    stream: DataFrame, checkpoint: str, batch_handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch and its label.

    Spark may reprocess the last batch after a restart. The label stays the same, so a
    `PartitionedTable` can use it as an idempotency key. It includes the query ID stored in
    `checkpoint`, so labels from different streams never collide.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError("Spark did not say which stream this batch belongs to")
        batch_handler(batch_df, f"stream-{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
