"""Sequence batching that minimises padding, using optimal length buckets and a token budget per batch.

Sequences are padded to the upper boundary of their bucket. The boundaries are computed by dynamic
programming over the length histogram, which has at most `max_length` rows regardless of corpus
size. Row numbering stays distributed even if a skewed bucket holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.vocabularies import token_count
from dinemart.operators.ordered import with_row_number
from dinemart.operators.ranking import require_positive
from dinemart.session import materialize_as_table


def pack_sequences(
    docs: DataFrame,
    *,
    tokens: Column | None = None,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Return one row per training sequence with its `batch_id` and `slot` in the batch, both consecutive from 0.

    `tokens` is a document's token count and defaults to `token_count` of its `text`. An EOS token is
    added, so a null or empty text is a sequence of length 1. A document longer than `max_length` is
    split into sequences, each with a `piece` index, `token_start` and `n_tokens`. A batch holds as many
    sequences from one `bucket` as fit in `token_budget` at its `padded_length`, in a deterministic
    pseudo-random order. Duplicate rows and null ids are packed like any other row.
    """
    if token_budget < require_positive(max_length):
        raise ValueError(
            f"a budget of {token_budget} tokens cannot hold a sequence of {max_length}"
        )
    length = (
        F.greatest((token_count() if tokens is None else tokens).cast("long"), F.lit(0))
        + 1
    )
    sequences = _split_into_sequences(
        materialize_as_table(docs.select("doc_id", length.alias("length"))), max_length
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_ranges = pairwise([0, *boundaries])
    bucket_counts = [
        sum(count for size, count in histogram.items() if low < size <= high)
        for low, high in bucket_ranges
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // batch_size)
            for count, batch_size in zip(bucket_counts, batch_sizes)
        ),
    ]

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    bucketed = sequences.withColumns(
        {"bucket": bucket, "lot": F.xxhash64("doc_id", "piece", "n_tokens")}
    )
    row_index = F.col("position") - 1
    batch_size = _lookup_by_bucket(batch_sizes)
    return with_row_number(bucketed, ["bucket"], ["lot"], "position").select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + F.floor(row_index / batch_size)).alias(
            "batch_id"
        ),
        (row_index % batch_size).cast("int").alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending upper boundaries that minimise total padding.

    `histogram` maps each sequence length to its count.
    """
    lengths = sorted(histogram)
    buckets = min(require_positive(buckets), len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    # `min_cost[b, n]` is the minimum padded size of the sequences with the first `n` lengths, using `b` buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    backpointers = np.zeros(min_cost.shape, np.intp)
    for stop, boundary in enumerate(lengths, start=1):
        costs = (
            min_cost[:-1, :stop]
            + (cumulative_counts[stop] - cumulative_counts[:stop]) * boundary
        )
        min_cost[1:, stop], backpointers[1:, stop] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, stop = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[stop - 1])
        stop = backpointers[bucket, stop]
    return boundaries[::-1]


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    starts = F.posexplode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))
    ).alias("piece", "token_start")
    n_tokens = F.least(F.col("length") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    return doc_lengths.select("*", starts).select(
        "doc_id", "piece", "token_start", n_tokens.alias("n_tokens")
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.get(F.array(*(F.lit(value).cast("long") for value in values)), "bucket")
