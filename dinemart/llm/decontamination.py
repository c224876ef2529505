"""Detect benchmark contamination in training documents using spaced seeds that tolerate word substitutions.

A document overlaps a benchmark item if they share `WINDOW` consecutive words with at most `SUBSTITUTIONS`
mismatches. Case, punctuation and whitespace are ignored. Items shorter than the window must match
exactly and in full, and items with fewer than 8 words (the shortest mask) never match.

A seed is the hash of the words at the 1 positions of a mask. Document seeds are joined to item seeds,
and each candidate match is verified by comparing the surrounding words. A size-bounded Bloom filter
removes nearly all seeds of clean documents before the join, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import with_optimizer_barrier, or_zero
from dinemart.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    hash_together,
    rechunk_batches,
    sanitize_text,
)
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.session import materialize_as_table

WINDOW = 13
SUBSTITUTIONS = 2

# For any two substitutions in a window, at least one mask fits in the window with no 1 on either position.
MASKS = ("11110111", "111101011", "11001001111")

MAX_FILTER_BITS = 1 << 27

_FILTER_BITS_PER_SEED = 128
_PROBE_SHIFTS = (0, 12, 24, 36)

# Long runs of seed hits are split into excerpts of about this many words, overlapping by one window.
_EXCERPT_WORDS = 256

_EXCERPT_SCHEMA = "id long, text_hash long, start long, words array<long>, seeds array<long>, positions array<long>"
_BROADCAST_BYTES = 16 << 20


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of a text in `docs` and an `item_id` in `benchmark`.

    Texts are keyed by `doc_id` and `text_hash` to distinguish rows with null or duplicate ids.
    `first_word` and `last_word` span all overlaps with the item, as zero-based indices among the words
    that contain a letter or digit. Null and empty texts never match, on either side.
    """
    item_excerpts = _extract_excerpts(benchmark, "item_id", None)
    doc_excerpts = _extract_excerpts(
        docs, "doc_id", _build_seed_bloom_filter(item_excerpts)
    )

    item_seeds = item_excerpts.select(
        "excerpt", F.inline(F.arrays_zip("seeds", "positions"))
    ).toDF("item", "seed", "in_item")
    doc_seeds = doc_excerpts.select(
        "excerpt", F.inline(F.arrays_zip("seeds", "positions"))
    ).toDF("excerpt", "seed", "position")
    shift = (F.col("position") - F.col("in_item")).cast("int").alias("shift")
    alignments = (
        skew_join(doc_seeds, item_seeds, ["seed"])
        .select("excerpt", "item", shift)
        .distinct()
    )

    item_words = item_excerpts.select("excerpt", "id", "words").toDF(
        "item", "item_id", "item_words"
    )
    verified = _verify_alignments(
        skew_join(alignments.join(doc_excerpts, "excerpt"), item_words, ["item"])
    )
    per_item = verified.groupBy(F.col("id").alias("doc_id"), "text_hash", "item_id")
    return per_item.agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the overlapping item count `n_items` for each row of `docs`."""
    counts = (
        find_overlaps(docs, benchmark)
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_items"))
    )
    counts = materialize_as_table(counts)
    doc_keys = docs.select("doc_id", _text_hash(docs).alias("text_hash"))
    joined = doc_keys.join(
        counts,
        _text_join_condition(doc_keys["doc_id"], doc_keys["text_hash"], counts),
        "left",
    )
    return joined.select(
        doc_keys["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        or_zero("n_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` that overlap no benchmark item, preserving all columns."""
    overlaps = materialize_as_table(
        find_overlaps(docs, benchmark).select("doc_id", "text_hash")
    )
    overlaps = broadcast_if_small(overlaps, _BROADCAST_BYTES)
    return docs.join(
        overlaps,
        _text_join_condition(docs["doc_id"], _text_hash(docs), overlaps),
        "left_anti",
    )


def _text_hash(rows: DataFrame) -> Column:
    return F.xxhash64(rows["text"])


def _text_join_condition(
    doc_id: Column, text_hash: Column, overlaps: DataFrame
) -> Column:
    return doc_id.eqNullSafe(overlaps["doc_id"]) & (text_hash == overlaps["text_hash"])


def _extract_excerpts(
    rows: DataFrame, key: str, bloom_filter: np.ndarray | None
) -> DataFrame:
    """Extract excerpts around the seeds that pass the Bloom filter, each with a unique `excerpt` id.

    `words` holds the word hashes from offset `start` in the text, and `positions` indexes `seeds` into `words`.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text"):
            words = TokenizedTexts.of(chunk["text"]).bare()
            hashes = words.hashes()
            seeds, positions = _extract_seeds(words, hashes, bloom_filter)
            if not len(seeds):
                continue
            row_indices = words.owners[positions]
            bucket_ids = (
                words.bounds[row_indices]
                + (positions - words.bounds[row_indices]) // _EXCERPT_WORDS
            )
            split_indices = (
                np.flatnonzero(
                    (np.diff(bucket_ids) != 0) | (np.diff(positions) > 2 * WINDOW)
                )
                + 1
            )
            seed_offsets = np.concatenate([[0], split_indices, [len(positions)]])
            row_indices = row_indices[seed_offsets[:-1]]
            starts = np.maximum(
                positions[seed_offsets[:-1]] - WINDOW, words.bounds[row_indices]
            )
            stops = np.minimum(
                positions[seed_offsets[1:] - 1] + WINDOW, words.bounds[row_indices + 1]
            )
            excerpt_hashes = np.concatenate(
                [hashes[start:stop] for start, stop in zip(starts, stops)]
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(row_indices),
                    "text_hash": chunk["text_hash"].take(row_indices),
                    "start": starts - words.bounds[row_indices],
                    "words": to_list_array(
                        excerpt_hashes.view(np.int64),
                        lengths_to_offsets(stops - starts),
                    ),
                    "seeds": to_list_array(seeds.view(np.int64), seed_offsets),
                    "positions": to_list_array(
                        positions - np.repeat(starts, np.diff(seed_offsets)),
                        seed_offsets,
                    ),
                }
            )

    texts = rows.select(
        rows[key].cast("long"), _text_hash(rows), sanitize_text("text")
    ).toDF("id", "text_hash", "text")
    excerpts = texts.mapInArrow(extract_partition, _EXCERPT_SCHEMA)
    return materialize_as_table(
        excerpts.withColumn("excerpt", F.monotonically_increasing_id())
    )


def _extract_seeds(
    words: TokenizedTexts, hashes: np.ndarray, bloom_filter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that pass the Bloom filter, across all masks, and their start positions, in word order."""
    per_mask = []
    for mask_index, mask in enumerate(MASKS):
        n_windows = max(len(hashes) - len(mask) + 1, 0)
        seeds = hash_together(
            (hashes[i : i + n_windows] for i, digit in enumerate(mask) if digit == "1"),
            mask_index,
        )
        positions = np.flatnonzero(
            words.owners[:n_windows] == words.owners[len(mask) - 1 :]
        )
        for shift in () if bloom_filter is None else _PROBE_SHIFTS:
            bits = (
                (seeds[positions] >> np.uint64(shift))
                & np.uint64(64 * len(bloom_filter) - 1)
            ).view(np.int64)
            positions = positions[(bloom_filter[bits >> 6] >> (bits & 63)) & 1 == 1]
        per_mask.append((seeds[positions], positions))
    seeds, positions = map(np.concatenate, zip(*per_mask))
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _build_seed_bloom_filter(item_excerpts: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, packed into 64-bit blocks.

    The size is capped at `MAX_FILTER_BITS`; reaching the cap only raises the false positive rate.
    """
    seeds = item_excerpts.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    blocks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Keep the alignments that contain an overlap, adding its `first_word` and `last_word` in the document.

    Word `i` of `item_words` is aligned with word `i + shift` of `words`.
    """
    shift = F.col("shift")
    item_length = F.size("item_words")
    start = F.greatest(F.lit(0), -shift)
    stop = F.least(item_length, F.size("words") - shift)
    window_size = F.least(F.lit(WINDOW), item_length)
    extra_matches = (
        F.when(item_length >= WINDOW, WINDOW - SUBSTITUTIONS).otherwise(item_length) - 1
    )
    matches = F.filter(
        F.sequence(start, stop - 1),
        lambda pos: F.get("item_words", pos) == F.get("words", pos + shift),
    )
    overlap_starts = F.filter(
        "equal",
        lambda pos, index: F.get("equal", index + extra_matches) - pos < window_size,
    )
    overlap_ends = F.filter(
        "equal",
        lambda pos, index: pos - F.get("equal", index - extra_matches) < window_size,
    )
    doc_offset = F.col("start") + shift
    return (
        alignments.filter(stop - start >= window_size)
        .withColumn("equal", with_optimizer_barrier(matches))
        .withColumn("first_word", doc_offset + F.array_min(overlap_starts))
        .withColumn("last_word", doc_offset + F.array_max(overlap_ends))
        .filter(F.col("first_word").isNotNull())
    )
