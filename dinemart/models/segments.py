"""Behavioural segmentation of diners."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.money import finite_or_null
from dinemart.functions.numbers import parse_star_rating
from dinemart.session import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_diners(
    users: DataFrame, visits: DataFrame, num_segments: int, seed: int = 0
) -> DataFrame:
    """Cluster known users with k-means on visit count, mean spend and mean rating.

    Visit count and spend are log-transformed, and all three features are standardised. Users with
    no positive sales amount or no valid rating are excluded.
    """
    user_stats = materialize(
        visits.groupBy("userid")
        .agg(
            F.count("*").alias("visits"),
            F.avg(F.when(finite_or_null() > 0, F.col("salesamount"))).alias(
                "mean_amount"
            ),
            F.avg(parse_star_rating()).alias("mean_rating"),
        )
        .dropna()
        .join(users, "userid", "left_semi")
    )
    features = [F.ln("visits"), F.ln("mean_amount"), F.col("mean_rating")]
    num_users, *moments = user_stats.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if num_users == 0:
        return user_stats.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
    ]
    user_features = user_stats.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(user_features).transform(user_features).drop("features")
