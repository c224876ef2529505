"""Compute document likelihoods under a unigram subword model, marginalized over all segmentations.

The pieces and their scores come from an existing vocabulary, and the scores can be adapted to the
training texts. Pieces never cross word boundaries, so a document's lattice is a chain of word lattices
and each distinct word in the corpus is scored once. A smoothed word-level model built from the same
counts provides a baseline.

A size-bounded table of the most frequent words is looked up map-side. The remaining words are joined,
so the word table can be any size and frequent words do not become hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.lattice import Lattice, PieceTrie
from dinemart.llm.vocabularies import load_piece_probabilities
from dinemart.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    to_list_array,
    chunk_slices,
    rechunk_batches,
    sanitize_text,
)
from dinemart.operators.joins import skew_join
from dinemart.session import materialize_as_table

# Additive smoothing constant for the baseline model.
SMOOTHING = 0.1

# Maximum size of the map-side lookup table of common words, including their scores.
COMMON_WORD_BYTES = 12 << 20

# Prior strength during adaptation: the vocabulary's original scores count as this many observed pieces.
_PRIOR_PIECES = 10_000

_TEXT_CHUNK_BYTES = 4 * CHUNK_BYTES
_LATTICE_BYTES = 1 << 18
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    pieces: Mapping[bytes, float] | None = None,
    adaptation_steps: int = 2,
    common_word_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Score every row of `docs`, training on the rows where `held_out` is false or null.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token; a null text has only EOS.
    The output columns are:

    - `doc_id`, `held_out` and `n_tokens`;
    - `n_known`, the number of the document's tokens seen in training;
    - `train_tokens`, the total number of training tokens;
    - `base_score`, the log10 probability under the smoothed word-level baseline;
    - `score`, the log10 probability under the subword model.

    `pieces` defaults to `load_piece_probabilities()` and must include every single byte. `adaptation_steps`
    is the number of expectation-maximization iterations; with 0, the given weights are used. Duplicate
    rows and rows with a null id are counted and scored like any other.
    """
    is_held_out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    counts = materialize_as_table(_count_words(texts))
    n_eos = texts.filter(~F.col("held_out")).count()
    n_words, vocab_size = counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_eos
    smoothed_total = train_tokens + SMOOTHING * (vocab_size + (n_eos > 0) + 1)

    pieces = pieces or load_piece_probabilities()
    trie = PieceTrie(list(pieces))
    log_weights, log_eos = _fit_log_weights(
        counts,
        trie,
        np.array(list(pieces.values())),
        n_words or 0,
        n_eos,
        adaptation_steps,
    )
    word_scores = materialize_as_table(
        counts.withColumns(
            {
                "n_known": (F.col("count") > 0).cast("double"),
                "base_score": F.log10((F.col("count") + SMOOTHING) / smoothed_total),
                "score": _log_marginal("word", trie, log_weights) / math.log(10),
            }
        )
    )
    return _sum_per_document(texts, word_scores, common_word_bytes).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known").cast("long") + int(n_eos > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_eos + SMOOTHING) / smoothed_total)).alias(
            "base_score"
        ),
        (F.col("score") + log_eos / math.log(10)).alias("score"),
    )


def _tokenize(chunk: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(chunk["text"]))


def _count_words(texts: DataFrame) -> DataFrame:
    """Return every `word` in the corpus with its `count` in the training texts, which may be 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _TEXT_CHUNK_BYTES):
            words = _tokenize(chunk)
            train_mask = np.repeat(
                ~chunk["held_out"].to_numpy(zero_copy_only=False), words.counts
            )
            counts = np.bincount(
                words.codes[train_mask], minlength=len(words.vocabulary)
            )
            yield pa.record_batch({"word": words.vocabulary, "count": counts})

    partial_counts = (
        texts.drop("doc_id")
        .mapInArrow(count_partition, "word string, count long")
        .filter(F.col("word") != "")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _fit_log_weights(
    counts: DataFrame,
    trie: PieceTrie,
    prior: np.ndarray,
    n_words: int,
    n_eos: int,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the piece and EOS log probabilities by expectation-maximization. The probabilities jointly sum to 1."""

    def normalize(piece_counts: np.ndarray) -> tuple[np.ndarray, float]:
        smoothed = np.append(piece_counts + _PRIOR_PIECES * prior, n_eos + 1)
        log_probs = np.log(smoothed / smoothed.sum())
        return log_probs[:-1], float(log_probs[-1])

    log_weights, log_eos = normalize(n_words * prior)
    for _ in range(steps):
        log_weights, log_eos = normalize(
            _compute_expected_counts(
                counts.filter(F.col("count") > 0), trie, log_weights
            )
        )
    return log_weights, log_eos


def _compute_expected_counts(
    counts: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts from word counts (the E-step). Collects one row per piece to the driver."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for chunk in rechunk_batches(batches, "word", _LATTICE_BYTES):
            piece_counts += Lattice(trie, chunk["word"]).expected_uses(
                log_weights, chunk["count"].to_numpy()
            )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    totals = (
        counts.mapInArrow(accumulate_counts, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_weights))


def _log_marginal(word_col: str, trie: PieceTrie, log_weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        parts = [
            Lattice(trie, words[part]).log_marginals(log_weights)
            for part in chunk_slices(words, _LATTICE_BYTES)
        ]
        return pa.array(np.concatenate(parts))

    return log_marginal(word_col)


def _collect_common_words(word_scores: DataFrame, limit_bytes: int) -> pa.Table:
    """Collect the scores of the most frequent words, taking as many whole frequency buckets as fit `limit_bytes`."""
    bucketed = word_scores.withColumns(
        {
            "grade": F.floor(4 * F.log2(F.col("count") + 1)),
            "bytes": F.octet_length("word") + 32,
        }
    )
    min_bucket, total_bytes = math.inf, 0
    for bucket, bucket_bytes in sorted(
        bucketed.groupBy("grade").agg(F.sum("bytes")).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes <= limit_bytes:
            min_bucket = bucket
    return (
        bucketed.filter(F.col("grade") >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _sum_per_document(
    texts: DataFrame, word_scores: DataFrame, common_word_bytes: int
) -> DataFrame:
    """Return `n_words` and the summed word scores for each row of `texts`."""
    common_words = _collect_common_words(word_scores, common_word_bytes)

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = {
            name: np.append(common_words[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
        }
        for chunk in rechunk_batches(batches, "text", _TEXT_CHUNK_BYTES):
            words = _tokenize(chunk)
            lookup_indices = (
                pc.index_in(words.vocabulary, common_words["word"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            rare_indices = np.flatnonzero(lookup_indices[words.codes] < 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_words": words.counts,
                    **{
                        name: words.totals(column[lookup_indices])
                        for name, column in columns.items()
                    },
                    "rare": to_list_array(
                        words.vocabulary.take(words.codes[rare_indices]),
                        np.searchsorted(rare_indices, words.bounds),
                    ),
                }
            )

    sum_schema = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partial_sums = texts.mapInArrow(
        sum_common_scores,
        f"doc_id long, held_out boolean, n_words long, {sum_schema}, rare array<string>",
    )
    partial_sums = materialize_as_table(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = skew_join(
        partial_sums.select("row", F.explode("rare").alias("word")),
        word_scores,
        ["word"],
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)
