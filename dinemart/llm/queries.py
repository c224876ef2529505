"""Queries that run each operator on its full table in a corpus directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.llm import warc
from dinemart.llm.corpus import (
    DECISION_THRESHOLD,
    Corpus,
    is_quality_holdout,
    is_toxicity_holdout,
)
from dinemart.llm.decontamination import flag_contaminated
from dinemart.llm.extraction import extract_main_texts
from dinemart.llm.likelihood import score_documents
from dinemart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from dinemart.llm.neighbours import find_nearest_neighbours
from dinemart.llm.packing import pack_sequences
from dinemart.llm.samples import in_fold
from dinemart.llm.sharding import shard_documents
from dinemart.session import new_scratch_path


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch every document's token sequences using length buckets that minimise padding."""
    return pack_sequences(Corpus(spark, data_dir).table("documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    corpus = Corpus(spark, data_dir)
    return _build_predictions(
        corpus.table("documents"), corpus.quality_model().score(), is_quality_holdout()
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, and identical texts share a shard."""
    assignments = shard_documents(
        Corpus(spark, data_dir).table("documents"), num_shards
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    return extract_main_texts(Corpus(spark, data_dir).table("pages"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the benchmark items each one matches."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out from training."""
    corpus = Corpus(spark, data_dir)
    return _build_predictions(
        corpus.table("documents"),
        corpus.toxicity_model().score(),
        is_toxicity_holdout(),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).table("documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as whole-file gzip WARCs, normalise them, and describe the records that are read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(Corpus(spark, data_dir).table("pages"), f"{archive_dir}/whole")
    return warc.describe_pages(
        warc.read_records(
            warc.normalise(spark, f"{archive_dir}/whole", f"{archive_dir}/by-record")
        )
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_step`, excluding itself."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    ).neighbours


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword and word models trained on 90% of the documents."""
    return score_documents(
        Corpus(spark, data_dir).table("documents"), held_out=in_fold(0, 10)
    )


def _build_predictions(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
