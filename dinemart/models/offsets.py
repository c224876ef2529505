"""Additive bias model: a visit's value is the global mean plus a place offset and a user offset."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import or_zero
from dinemart.operators.graph import iterate, sender
from dinemart.operators.joins import skew_join
from dinemart.operators.ranking import require_positive
from dinemart.session import materialize


class OffsetModel(NamedTuple):
    """A fitted model. Both DataFrames have an ID column, `observations`, `raw_mean` and `offset`."""

    mean: float
    places: DataFrame
    users: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each row's `userid` and `placeid`. Unseen users and places get a zero offset."""
        place_offsets = self.places.select("placeid", F.col("offset").alias("_place"))
        user_offsets = self.users.select("userid", F.col("offset").alias("_user"))
        joined = skew_join(
            skew_join(df, place_offsets, ["placeid"], "left"),
            user_offsets,
            ["userid"],
            "left",
        )
        return joined.select(
            *df.columns,
            (or_zero("_place") + or_zero("_user") + self.mean).alias(output_col),
        )


def fit_offsets(
    observations: DataFrame, iterations: int, shrinkage: float
) -> OffsetModel:
    """Fit place and user offsets to rows of `userid`, `placeid` and `value` by alternating least squares.

    Each offset is the mean residual given the other side's offsets, regularised towards zero as if
    there were `shrinkage` extra observations with a zero residual.
    """
    pair_totals = materialize(
        observations.groupBy("userid", "placeid").agg(
            F.count("*").alias("weight"), F.sum("value").alias("total")
        )
    )
    place_totals = _totals(pair_totals, "placeid")
    user_totals = _totals(pair_totals, "userid")
    mean = (
        place_totals.agg(F.try_divide(F.sum("total"), F.sum("observations"))).first()[0]
        or 0.0
    )

    def solve_offsets(
        node_totals: DataFrame, neighbour_offsets: DataFrame | None
    ) -> DataFrame:
        terms = node_totals.withColumn("value", F.lit(0.0))
        if neighbour_offsets is not None:
            terms = terms.unionByName(neighbour_offsets, allowMissingColumns=True)
        count = F.sum("observations")
        total = F.sum("total")
        offset = (total - count * mean - F.sum("value")) / (count + shrinkage)
        return terms.groupBy("node").agg(count, total / count, offset.alias("value"))

    def build_edges(source_col: str, target_col: str) -> DataFrame:
        return pair_totals.select(
            F.col(source_col).alias("source"),
            F.col(target_col).alias("target"),
            "weight",
        )

    with sender(build_edges("userid", "placeid")) as send_to_places, sender(
        build_edges("placeid", "userid")
    ) as send_to_users:

        def refit(place_offsets: DataFrame) -> DataFrame:
            return solve_offsets(
                place_totals,
                send_to_places(
                    solve_offsets(user_totals, send_to_users(place_offsets))
                ),
            )

        place_offsets = iterate(
            solve_offsets(place_totals, None), refit, require_positive(iterations) - 1
        )
        user_offsets = materialize(
            solve_offsets(user_totals, send_to_users(place_offsets))
        )
    columns = ("observations", "raw_mean", "offset")
    return OffsetModel(
        mean,
        place_offsets.toDF("placeid", *columns),
        user_offsets.toDF("userid", *columns),
    )


def _totals(pair_totals: DataFrame, key: str) -> DataFrame:
    aggregates = (F.sum("weight").alias("observations"), F.sum("total").alias("total"))
    return materialize(pair_totals.groupBy(F.col(key).alias("node")).agg(*aggregates))
