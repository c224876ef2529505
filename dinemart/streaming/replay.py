"""Replay stored rows through a streaming job for backfills or testing.

Rows are delivered unchanged in a few batches of files (`waves`). The job is stopped before the last
batch and restarted from its checkpoint, so a replay also exercises checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dinemart.functions.times import clock_seconds
from dinemart.session import new_scratch_path
from dinemart.sources.deliveries import restore_deliveries, stream_lines
from dinemart.sources.files import HadoopPath

NUM_REPLAY_BATCHES = 3


class Replay:
    """Stages batches of files and moves them, one batch at a time, into the source directory of `stream`."""

    stream: DataFrame

    def __init__(self, spark: SparkSession):
        replay_dir = HadoopPath.at(spark, new_scratch_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._inbox = (replay_dir / "inbox").make()

    @classmethod
    def of_visits(cls, visits: DataFrame, waves: int = NUM_REPLAY_BATCHES) -> Replay:
        """Create a replay of fact rows, split into roughly equal batches in load timestamp order."""
        spark = visits.sparkSession
        replay = cls(spark)
        load_seconds = clock_seconds("dw_created_ts")
        upper_bounds = (
            visits.agg(
                F.percentile_approx(
                    load_seconds, [(i + 1) / waves for i in range(waves)], 100
                )
            ).first()[0]
            or []
        )
        batch_index = sum(
            ((load_seconds > bound).cast("int") for bound in upper_bounds[:-1]),
            F.lit(0),
        )
        visits.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
            str(replay._waiting)
        )
        replay.stream = spark.readStream.schema(visits.schema).parquet(
            str(replay._inbox), recursiveFileLookup=True
        )
        return replay

    @classmethod
    def of_deliveries(
        cls, archive_df: DataFrame, waves: int = NUM_REPLAY_BATCHES
    ) -> Replay:
        """Create a replay of archived deliveries, assigned to batches round-robin so that some arrive out of order."""
        spark = archive_df.sparkSession
        replay = cls(spark)
        restored_dir = HadoopPath.at(
            spark, restore_deliveries(archive_df, new_scratch_path(spark, "deliveries"))
        )
        for index, name in enumerate(restored_dir.names()):
            (restored_dir / name).move_to(
                (replay._waiting / f"wave={index % waves}").make() / name
            )
        replay.stream = stream_lines(spark, str(replay._inbox))
        return replay

    def run(self, writers: Sequence[DataStreamWriter]) -> None:
        """Feed the staged batches to writers that read `stream`, blocking until all are processed."""
        batch_names = sorted(
            self._waiting.names(), key=lambda name: int(name.removeprefix("wave="))
        )
        for batch_group in (batch_names[:-1], batch_names[-1:]):
            with ExitStack() as stack:
                queries = []
                for writer in writers:
                    queries.append(writer.start())
                    stack.callback(queries[-1].stop)
                for batch_name in batch_group:
                    (self._waiting / batch_name).move_to(self._inbox / batch_name)
                    for query in queries:
                        query.processAllAvailable()
