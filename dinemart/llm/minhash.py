"""Shingle sets and their one-permutation MinHash signatures.

Each shingle is hashed once for all `BINS` values of a signature: the top bits select a bin, and each
bin keeps its minimum hash. An empty bin copies the value of the first non-empty bin in its own
random probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017). The probability that two sets collide in a bin then equals their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    hash_together,
    rechunk_batches,
    sorted_distinct,
)

BINS = 256

# Maximum probability that a pair at the threshold shares no LSH band. Bands are as long as this bound allows.
FALSE_NEGATIVE_RATE = 1e-5

_BIN_SHIFT = np.uint64(56)


def band_length(threshold: float) -> int:
    """Return the number of bins per LSH band for a similarity threshold."""
    valid_lengths = (
        bins
        for bins in range(1, BINS + 1)
        if (1 - threshold**bins) ** (BINS // bins) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_lengths, default=1)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `shingle_words`-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text with no words yields an empty set.
    """
    for chunk_slice in chunk_slices(texts):
        words = TokenizedTexts.of(pc.ascii_lower(texts[chunk_slice]))
        hashes = words.hashes()
        num_shingles = max(len(hashes) - shingle_words + 1, 0)
        all_shingles = hash_together(
            hashes[offset : offset + num_shingles] for offset in range(shingle_words)
        )
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= shingle_words:
                yield sorted_distinct(all_shingles[start : stop - shingle_words + 1])
            else:
                yield (
                    hash_together(hashes[start:stop, None])
                    if stop > start
                    else hashes[:0]
                )


def shingles(text: ColumnOrName, shingle_words: int) -> Column:
    """Return the shingle set of a non-null text as an array of hashes."""

    @F.arrow_udf("array<long>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        shingle_sets = list(iter_shingle_sets(texts, shingle_words))
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    return shingle_set(text)


class MinHasher:
    """Computes MinHash signatures of shingle sets."""

    def __init__(self) -> None:
        self._bins = np.arange(BINS)
        bin_ids = self._bins.astype(np.uint64)
        # `_tried[b, a]` is the bin that bin `b` probes on attempt `a`. `_attempt` is the inverse, indexed by probed bin.
        self._tried = np.argsort(
            hash_together([bin_ids[:, None], bin_ids, bin_ids]), axis=1, kind="stable"
        )
        self._attempt = np.ascontiguousarray(
            np.argsort(self._tried, axis=1).T, np.uint8
        )

    def sign(self, shingle_set: np.ndarray) -> np.ndarray:
        """Return the signature of a sorted array of hashes, or all zeros if it is empty."""
        if not len(shingle_set):
            return np.zeros(BINS, np.uint64)
        bin_counts = np.bincount(
            (shingle_set >> _BIN_SHIFT).astype(np.intp), minlength=BINS
        )
        non_empty = bin_counts > 0
        source_bins = np.where(
            non_empty,
            self._bins,
            self._tried[self._bins, self._attempt[non_empty].min(axis=0)],
        )
        return shingle_set[(bin_counts.cumsum() - bin_counts)[source_bins]]


def compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute `n_shingles`, a 128-bit shingle set `fingerprint` and LSH `buckets` for each (`doc_id`, `text`) row.

    A bucket is the hash of a band's index and values.
    """
    bins_per_band = band_length(threshold)
    num_bands = BINS // bins_per_band

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for chunk in rechunk_batches(batches, "text"):
            shingle_sets = list(iter_shingle_sets(chunk["text"], shingle_words))
            signatures = np.array([hasher.sign(hashes) for hashes in shingle_sets])[
                :, : num_bands * bins_per_band
            ]
            buckets = hash_together(
                [
                    np.arange(num_bands, dtype=np.uint64),
                    *np.hsplit(signatures, bins_per_band),
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(),
                        np.arange(len(shingle_sets) + 1) * num_bands,
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )
