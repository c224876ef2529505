"""Iterative graph algorithms on edge-list DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.session import materialize, materialize_as_table

# Nodes with an out-degree above this have their edges sharded across several tasks.
SHARD_EDGES = 100_000

# Steps between checkpoints run as one plan, so each reuses the previous step's partitioning.
STEPS_PER_CHECKPOINT = 4

# ID of PageRank's virtual pool node; real node IDs start at 0.
_POOL = -1

Step = Callable[[DataFrame], DataFrame]


def iterate(rows: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply `step` repeatedly and materialize the result. `step` must read its input only once."""
    for i in range(iterations):
        rows = step(materialize(rows) if i and i % STEPS_PER_CHECKPOINT == 0 else rows)
    return materialize(rows)


@contextmanager
def sender(edges: DataFrame, shard_edges: int = SHARD_EDGES) -> Iterator[Step]:
    """Yield a reusable message-passing function that sends node values along the edges.

    `edges` has columns `source`, `target` and `weight`, and should be materialized. The function takes
    (`node`, `value`) rows and returns one row per edge, with the target as `node` and the source's
    value times the edge weight as `value`. The edges are shuffled once and cached with that partitioning.
    """
    shard_counts = edges.groupBy("source").agg(
        F.ceil(F.count("*") / shard_edges).alias("shards")
    )
    hubs = materialize(shard_counts.filter(F.col("shards") > 1))
    has_hubs = not hubs.isEmpty()
    num_shards = F.coalesce("shards", F.lit(1))
    join_keys = ["source"]
    if has_hubs:
        hubs = broadcast_if_small(hubs)
        join_keys.append("shard")
        shard = F.pmod(F.xxhash64("target"), num_shards).alias("shard")
        edges = skew_join(edges, hubs, ["source"], "left").select(*edges.columns, shard)
    partitioned_edges = (
        edges.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )

    def send_messages(node_values: DataFrame) -> DataFrame:
        outgoing = node_values.select(F.col("node").alias("source"), "value")
        if has_hubs:
            all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
            outgoing = outgoing.join(hubs, "source", "left").withColumn(
                "shard", all_shards
            )
        message = (F.col("value") * F.col("weight")).alias("value")
        return partitioned_edges.join(outgoing.hint("merge"), join_keys).select(
            F.col("target").alias("node"), message
        )

    try:
        yield send_messages
    finally:
        partitioned_edges.unpersist()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank `score` of every `node` with a fixed number of iterations.

    `edges` has columns `source`, `target` and `weight`. Rank that a node does not send along its edges
    (all of it, for a dangling node) is redistributed uniformly through a virtual pool node. Each
    iteration is therefore a single sum over edges, with no global total to collect.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    node_index = materialize(
        nodes.join(out_weights, "node", "left").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    initial_scores = nodes.sparkSession.range(_POOL, _POOL + 1).select(
        F.col("id").alias("node"), F.lit(1.0).alias("value")
    )
    with sender(_build_transition_edges(node_index, edges, damping)) as send_messages:
        # The extra first iteration only distributes the pool, initializing every node's score.
        scores = iterate(
            initial_scores, lambda df: _sum_per_node(send_messages(df)), iterations + 1
        )
    return node_index.join(scores.toDF("id", "score"), "id").select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns, one per endpoint. Edges are rewired until each component is a star around
    its root (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A long chain converges
    in logarithmically many iterations, each of which needs only the minimum neighbour of each node.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize_as_table(
            _rewire_smaller_neighbours(materialize(_rewire_larger_neighbours(links)))
        )
    return links


def _build_transition_edges(
    node_index: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build edges between node IDs, including the pool, weighted by transition probability.

    The fraction of a node's incoming rank that it will not forward is credited to the pool in the same step.
    """
    teleport_prob = (
        F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping).alias("unsent")
    )
    sources = node_index.select(
        F.col("node").alias("source"), F.col("id").alias("source_id"), "outflow"
    )
    targets = node_index.select(F.col("node").alias("target"), "id", teleport_prob)
    damped_edges = skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    ).select("source_id", "id", F.col("weight") / F.col("outflow") * damping, "unsent")
    from_pool = targets.select(
        F.lit(_POOL), "id", F.lit(1 / max(node_index.count(), 1)), "unsent"
    )
    transitions = materialize(
        damped_edges.union(from_pool).toDF("source", "target", "weight", "unsent")
    )
    to_pool = transitions.groupBy("source").agg(
        F.lit(_POOL), F.sum(F.col("weight") * F.col("unsent"))
    )
    return transitions.drop("unsent").union(to_pool)


def _sum_per_node(messages: DataFrame) -> DataFrame:
    return messages.groupBy("node").agg(F.sum("value").alias("value"))


def _rewire_larger_neighbours(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return skew_join(links, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _rewire_smaller_neighbours(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    rewired_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_join(links, min_neighbours, ["node"])
        .select(rewired_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_larger").alias("smaller"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("smaller") > 0) & (F.col("all") > 1)).isEmpty()
