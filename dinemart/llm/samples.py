"""Deterministic folds and bounded samples, based only on hashes of the ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.minhash import shingles
from dinemart.llm.words import sanitize_text
from dinemart.operators.ranking import first_per_group, require_positive

# Maximum number of labelled documents used to train a classifier.
SAMPLE_ROWS = 30_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the smallest hash of `key`, or all rows if there are fewer.

    Rows with a hash well above the expected cutoff are filtered out first, so the final sort and limit
    processes few rows regardless of the number of partitions.
    """
    normalised_hash = F.xxhash64(key) / 2.0**64 + 0.5
    oversample_fraction = (2 * require_positive(sample_size) + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= oversample_fraction)
        .orderBy(normalised_hash, key)
        .limit(sample_size)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `text` and `label` for at most `sample_rows` labelled documents.

    A label is valid if it is 0 or 1 and has a `doc_id`; conflicting labels resolve to 1. Texts are
    deduplicated by label and minimum five-word shingle hash. This removes all exact duplicates and most
    near duplicates, which would otherwise be treated as independent samples.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        sample_rows,
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = labelled_docs.select(sanitize_text("text").alias("text"), "label")
    hashed_texts = texts.withColumn("family", F.array_min(shingles("text", 5)))
    return first_per_group(
        hashed_texts, ["family", "label"], [F.xxhash64("text")]
    ).select("text", "label")
