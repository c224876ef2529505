"""Batch upserts into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import broadcast_if_small, hint_shuffle_hash, is_small
from dinemart.operators.spread import spread


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target` with `batch` upserted: new keys are inserted and matching rows are replaced entirely.

    `batch` must have unique, non-null keys. It is scanned more than once, so it should be
    materialized. Columns are matched by name, and missing columns are filled with null. As long as
    the batch keys are small enough to broadcast, `target` is not shuffled.
    """
    unchanged = target.join(
        broadcast_if_small(batch.select(*key)), list(key), "left_anti"
    )
    return unchanged.select(*target.columns).unionByName(
        batch, allowMissingColumns=True
    )


def filter_new_records(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `target`. `batch` should be materialized.

    If the batch keys are small enough to broadcast, only matching target keys are shuffled, after
    map-side deduplication. Otherwise the batch keys are repartitioned as the build side of a shuffle
    hash join and the target keys are streamed. Either way, no task holds target keys absent from the batch.
    """
    batch_keys = batch.select(*key)
    build_side = (
        F.broadcast(batch_keys)
        if is_small(batch_keys)
        else hint_shuffle_hash(spread(batch_keys, key, batch_keys.count()))
    )
    existing_keys = target.select(*key).join(build_side, list(key), "left_semi")
    return batch.join(existing_keys.distinct(), list(key), "left_anti")
