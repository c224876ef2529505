"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Vectors are range-partitioned by their key on each curve and split into blocks of consecutive keys.
A query is compared with the blocks in a window around its own key. Candidates from all curves
are merged and ranked by exact Euclidean distance.

The required window size depends on the data: narrow if the intrinsic dimensionality is low, and
most of a curve if it is high. A bounded sample of the queries is therefore answered by brute force,
and the smallest window that reaches the target recall on it is used. A wide window is rounded out
to multi-block spans, so that a query is replicated to a few tasks rather than to every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.llm.hilbert import HilbertCurve
from dinemart.llm.samples import sample_by_hash
from dinemart.operators.joins import skew_join
from dinemart.operators.ordered import with_preceding_sum
from dinemart.operators.ranking import require_positive, top_k
from dinemart.session import materialize_as_table

_CANDIDATE_SCHEMA = "probe long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Number of query-vector distances computed at a time.
_TILE_PAIRS = 1 << 20

# Maximum size of a span of blocks, in bytes of double-precision vectors.
_SPAN_BYTES = 32 << 20


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the search `window` in blocks per side, and its `recall` on the sampled queries."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    num_curves: int = 4,
    block_rows: int = 1024,
    target_recall: float = 0.97,
    fit_rows: int = 2048,
    trial_queries: int = 256,
) -> SearchResult:
    """Find the `k` nearest `vectors` for each of `queries`, excluding its own id. Both have `vec_id` and `embedding`.

    The neighbours have `query_id`, a 1-based `rank`, `vec_id` and the distance as `score`; ties go to the
    smaller id. The curves are fitted on `fit_rows` vectors and the window is tuned on `trial_queries` queries.
    A row is ignored if its id is null, or its vector is null, all zeros, or has a non-finite component.
    Short vectors are zero-padded. Rows that share an id count as one, at their minimum distance.
    """
    # Search for `k` + 1 because a query matches itself. Copies of a vector beyond that count could never rank.
    search_k = require_positive(k) + 1
    indexed = materialize_as_table(
        top_k(
            _select_valid_vectors(vectors), ["vector"], ["id"], search_k, "copy"
        ).drop("copy")
    )
    valid_queries = materialize_as_table(_with_probe_id(_select_valid_vectors(queries)))
    probes = valid_queries.filter(F.col("id") == F.col("probe")).select("id", "vector")
    if indexed.isEmpty() or probes.isEmpty():
        return SearchResult(
            vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), 0, 1.0
        )

    points = indexed.withColumn("indexed", F.lit(1)).unionByName(
        probes.withColumn("indexed", F.lit(0))
    )
    dim = points.agg(F.max(F.size("vector"))).first()[0]
    sample = _to_matrix(
        sample_by_hash(indexed, "id", fit_rows).toArrow()["vector"], dim
    )
    curve_keys = materialize_as_table(
        _compute_curve_keys(
            points, [HilbertCurve.fit(sample, seed) for seed in range(num_curves)], dim
        )
    )
    positions = with_preceding_sum(
        curve_keys, ["curve"], ["key", "indexed", "id"], "indexed", "before"
    )
    block = F.floor(F.col("before") / block_rows).alias("block")
    positions = materialize_as_table(positions.select("id", "indexed", "curve", block))

    ground_truth = _merge_top_k(
        _brute_force_search(
            indexed,
            sample_by_hash(probes, "id", trial_queries).toArrow(),
            search_k,
            dim,
        ),
        "probe",
        search_k,
    )
    window, measured_recall = _find_min_window(
        ground_truth,
        positions,
        target_recall,
        at_least=math.ceil(search_k / block_rows),
    )
    last_block = (indexed.count() - 1) // block_rows
    span_points = _assign_spans(
        positions.join(points, ["id", "indexed"]),
        window,
        last_block,
        block_bytes=8 * dim * block_rows,
    )
    candidates = _search_spans(span_points, search_k, dim)

    matches = skew_join(
        valid_queries.select(F.col("id").alias("query_id"), "probe"),
        _merge_top_k(candidates, "probe", search_k),
        ["probe"],
    )
    ranked = _merge_top_k(
        matches.filter(F.col("query_id") != F.col("vec_id")), "query_id", k
    )
    return SearchResult(
        ranked.select("query_id", "rank", "vec_id", "score"), window, measured_recall
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct `id` and `vector` of rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    ).distinct()


def _with_probe_id(queries: DataFrame) -> DataFrame:
    """Add `probe`, the smallest id among queries with the same vector, so that duplicates are searched once."""
    return skew_join(
        queries, queries.groupBy("vector").agg(F.min("id").alias("probe")), ["vector"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _compute_curve_keys(
    points: DataFrame, curves: Sequence[HilbertCurve], dim: int
) -> DataFrame:
    """Return one row per point and `curve`, replacing the vector with its Hilbert `key` on that curve."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim)
            for curve_id, curve in enumerate(curves):
                keys = pa.array(
                    [key.tobytes() for key in curve.keys(matrix)], pa.binary()
                )
                columns = [
                    batch["id"],
                    batch["indexed"],
                    np.full(len(batch), curve_id, np.int32),
                    keys,
                ]
                yield pa.record_batch(columns, ["id", "indexed", "curve", "key"])

    return points.mapInArrow(
        encode_batches, "id long, indexed int, curve int, key binary"
    )


def _find_nearest_in_block(
    probes: pa.RecordBatch | pa.Table, block: pa.RecordBatch, k: int, dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `k` nearest ids in `block` for each probe, with the minimum exact distance per id."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    vectors = _to_matrix(block["vector"], dim)
    centred = vectors - vectors[0]
    squared_norms = (centred**2).sum(axis=1)
    id_starts = _run_starts(ids)
    kth_index = min(k, len(id_starts)) - 1
    tile_rows = max(_TILE_PAIRS // len(ids), 1)
    for start in range(0, len(probes), tile_rows):
        tile = probes.slice(start, tile_rows)
        probe_vectors = _to_matrix(tile["vector"], dim)
        # Prefilter with a matrix product. It has rounding error, so keep every candidate close to the kth score.
        approx_scores = squared_norms - 2 * (probe_vectors - vectors[0]) @ centred.T
        id_scores = (
            approx_scores
            if len(id_starts) == len(ids)
            else np.minimum.reduceat(approx_scores, id_starts, axis=1)
        )
        kth_score = np.partition(id_scores, kth_index)[:, kth_index, None]
        probe_idx, vector_idx = np.nonzero(
            ~(approx_scores > kth_score + 1e-10 * (squared_norms + np.abs(kth_score)))
        )
        pair_starts = _run_starts(probe_idx, ids[vector_idx])
        scores = np.minimum.reduceat(
            np.sqrt(
                ((probe_vectors[probe_idx] - vectors[vector_idx]) ** 2).sum(axis=1)
            ),
            pair_starts,
        )
        probe_idx = probe_idx[pair_starts]
        candidate_ids = ids[vector_idx[pair_starts]]
        top_idx = np.lexsort([candidate_ids, scores, probe_idx])[
            np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < k
        ]
        columns = [
            tile["id"].to_numpy()[probe_idx[top_idx]],
            candidate_ids[top_idx],
            scores[top_idx],
        ]
        yield pa.record_batch(columns, ["probe", "vec_id", "score"])


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of the equal-length `keys` arrays changes value."""
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )


def _brute_force_search(
    indexed: DataFrame, probes: pa.Table, k: int, dim: int
) -> DataFrame:
    """Compare a small set of `probes` with every indexed vector."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_block(probes, batch, k, dim)

    return indexed.mapInArrow(search_batches, _CANDIDATE_SCHEMA)


def _merge_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    merged = candidates.groupBy(query_col, "vec_id").agg(F.min("score").alias("score"))
    return top_k(merged, [query_col], ["score", "vec_id"], k, "rank")


def _find_min_window(
    ground_truth: DataFrame, positions: DataFrame, target_recall: float, at_least: int
) -> tuple[int, float]:
    """Return the smallest window that reaches `target_recall` over all curves combined, and its measured recall."""
    probes, vectors = (
        positions.filter(F.col("indexed") == is_indexed).select("id", "curve", "block")
        for is_indexed in (0, 1)
    )
    true_neighbours = ground_truth.filter(F.col("probe") != F.col("vec_id"))
    pairs = F.broadcast(true_neighbours).join(
        probes.toDF("probe", "curve", "home"), "probe"
    )
    pairs = F.broadcast(pairs).join(
        vectors.withColumnRenamed("id", "vec_id"), ["vec_id", "curve"]
    )
    gaps = pairs.groupBy("probe", "vec_id").agg(
        F.min(F.abs(F.col("block") - F.col("home"))).alias("gap")
    )
    gaps = np.array([row.gap for row in gaps.collect()] or [0])
    window = max(int(np.quantile(gaps, target_recall, method="higher")), at_least)
    return window, float((gaps <= window).mean())


def _assign_spans(
    points: DataFrame, window: int, last_block: int, block_bytes: int
) -> DataFrame:
    """Assign each vector to the `span` of its block, and replicate each probe to every span its window overlaps.

    A span is at most a quarter of the full window, which bounds the extra work from rounding to span boundaries.
    """
    span_blocks = max(min(window // 2, _SPAN_BYTES // block_bytes), 1)
    block = F.col("block")
    radius = F.when(F.col("indexed") == 1, 0).otherwise(window)
    window_start = F.greatest(block - radius, F.lit(0))
    window_end = F.least(block + radius, F.lit(last_block))
    return points.withColumn(
        "span",
        F.explode(
            F.sequence(
                F.floor(window_start / span_blocks), F.floor(window_end / span_blocks)
            )
        ),
    )


def _search_spans(span_points: DataFrame, k: int, dim: int) -> DataFrame:
    """Return each probe's `k` nearest vectors in each of its spans.

    A task holds one span in memory at a time and streams the probes, so it can handle any number of them.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, span = None, None
        for batch in batches:
            keys = np.column_stack(
                [batch[name] for name in ("curve", "span", "indexed")]
            )
            for start, stop in pairwise([*_run_starts(*keys.T), len(batch)]):
                *span_key, is_indexed = keys[start]
                if is_indexed:
                    span = (
                        pa.concat_batches([span, batch[start:stop]])
                        if span_key == current_key
                        else batch[start:stop]
                    )
                    current_key = span_key
                else:
                    yield from _find_nearest_in_block(batch[start:stop], span, k, dim)

    partitioned = span_points.drop("block").repartition("curve", "span")
    return partitioned.sortWithinPartitions(
        "curve", "span", F.desc("indexed")
    ).mapInArrow(search_batches, _CANDIDATE_SCHEMA)
