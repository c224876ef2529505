"""Read the tables in a corpus directory and train classifiers on its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from dinemart.llm.quality import QualityModel, fit_quality
from dinemart.llm.samples import in_fold
from dinemart.llm.toxicity import ToxicityModel, fit_toxicity
from dinemart.session import apply_defaults

# Scores at or above this threshold are classified as label 1.
DECISION_THRESHOLD = 0.3


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from quality model training."""
    return in_fold(0, 5)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return in_fold(2, 4)


class Corpus:
    """A directory with one `<table>.parquet` each for `documents`, `labels`, `benchmark`, `pages` and `embeddings`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = apply_defaults(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")

    def quality_model(self) -> QualityModel:
        return fit_quality(
            self.table("documents"), self.table("labels").filter(~is_quality_holdout())
        )

    def toxicity_model(self) -> ToxicityModel:
        return fit_toxicity(
            self.table("documents"), self.table("labels").filter(~is_toxicity_holdout())
        )
