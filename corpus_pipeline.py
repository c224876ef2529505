"""Training data pipeline: toxicity and quality filtering, near-deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, from which
it may read the labelled documents and the benchmark. All stages except packing return a subset of `docs`
with every column unchanged, regardless of its contents. Null text is treated as empty, and an empty
input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart.llm.corpus import DECISION_THRESHOLD, Corpus
from dinemart.llm.decontamination import drop_contaminated
from dinemart.llm.near_duplicates import drop_near_duplicates
from dinemart.llm.packing import pack_sequences
from dinemart.session import materialize_as_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored independently, even if its id is null."""
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_model().score() < DECISION_THRESHOLD
    )


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality. Each row is scored independently, even if its id is null."""
    return docs.filter(
        Corpus(spark, sf_dir).quality_model().score() >= DECISION_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Each row is checked independently, even if its id is null."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches, one output row per sequence. Empty text yields a single end token."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the corpus documents, materializing each stage's output to shared storage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
