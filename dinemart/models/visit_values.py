"""Rating and spend prediction for visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import favourite, clean_profile_text
from dinemart.functions.money import finite_or_null
from dinemart.functions.numbers import parse_star_rating
from dinemart.models.offsets import fit_offsets
from dinemart.operators.joins import skew_join
from dinemart.plans.common import filter_known_places, filter_known_users
from dinemart.quality.tables import BUDGETS
from dinemart.session import materialize

# Held-out error stops falling after three iterations.
_ITERATIONS = 3
_SHRINKAGE = 3.0
_DEFAULT_RATING = 3.0


def compute_debiased_ratings(
    users: DataFrame,
    places: DataFrame,
    visits: DataFrame,
    iterations: int,
    shrinkage: float,
) -> DataFrame:
    """Compute each place's rating, adjusted for rater bias and small sample size."""
    ratings = visits.select(
        "userid", "placeid", parse_star_rating().alias("value")
    ).dropna()
    model = fit_offsets(
        filter_known_users(filter_known_places(ratings, places), users),
        iterations,
        shrinkage,
    )
    debiased_rating = F.col("offset") + model.mean
    return model.places.select(
        "placeid", "observations", "raw_mean", debiased_rating
    ).toDF("placeid", "ratings", "raw_rating", "fair_rating")


def predict_user_place_ratings(
    users: DataFrame, places: DataFrame, train_visits: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Return a `predicted_rating` for each pair of known `userid` and `placeid` in `scoring_df`.

    In addition to user and place offsets, the model uses whether the place serves the user's
    favourite cuisine or another cuisine they like.
    """

    def add_context(df: DataFrame) -> DataFrame:
        joined = skew_join(df, users.select("userid", "favcuisine"), ["userid"])
        joined = skew_join(
            joined, places.select("placeid", "servedcuisines"), ["placeid"]
        )
        cuisine_match = (
            F.when(F.array_contains("servedcuisines", favourite()), "favourite")
            .when(F.arrays_overlap("servedcuisines", "favcuisine"), "liked")
            .otherwise("other")
        )
        return joined.select(*df.columns, cuisine_match.alias("context"))

    ratings = add_context(
        train_visits.select(
            "userid", "placeid", parse_star_rating().alias("value")
        ).dropna()
    )
    predictions = _fit_and_predict(
        ratings,
        add_context(scoring_df.select("userid", "placeid").distinct()),
        _DEFAULT_RATING,
    )
    clipped_rating = F.least(F.greatest("predicted", F.lit(1.0)), F.lit(5.0))
    return predictions.select(
        "userid", "placeid", clipped_rating.alias("predicted_rating")
    )


def predict_sales_amounts(
    users: DataFrame, places: DataFrame, train_visits: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Return a `predicted_amount` for each visit in `scoring_df` with a known user and place.

    Both visit inputs must come from `parse_visit_times`. Effects on spend are multiplicative, so the model
    fits the log amount. It uses user and place offsets, the user's budget, the hour and a weekend flag.
    """

    def add_context(df: DataFrame) -> DataFrame:
        budget = F.lower(clean_profile_text("budget"))
        budgets = users.select(
            "userid", F.when(budget.isin(*BUDGETS), budget).alias("budget")
        )
        context = F.struct(
            "budget", F.hour("visit_time"), F.weekday(F.to_date("visit_time")) >= 5
        )
        return skew_join(
            filter_known_places(df, places), budgets, ["userid"]
        ).withColumn("context", context)

    log_amounts = train_visits.filter(finite_or_null() > 0).select(
        "userid", "placeid", "visit_time", F.ln("salesamount").alias("value")
    )
    visits = scoring_df.select(
        "userid", "placeid", "visitdate", "visit_time"
    ).distinct()
    predictions = _fit_and_predict(add_context(log_amounts), add_context(visits), 0.0)
    return predictions.select(
        "userid", "placeid", "visitdate", F.exp("predicted").alias("predicted_amount")
    )


def _fit_and_predict(
    observations: DataFrame, scoring_df: DataFrame, default_value: float
) -> DataFrame:
    """Add `predicted`: the mean `value` of the row's `context`, plus offsets for its place and user.

    There are at most a few hundred distinct contexts regardless of data size, so the means are broadcast.
    """
    observations = materialize(
        observations.select("userid", "placeid", "context", "value")
    )
    global_mean = observations.agg(
        F.coalesce(F.avg("value"), F.lit(default_value))
    ).first()[0]
    smoothed_mean = (F.sum("value") + global_mean * _SHRINKAGE) / (
        F.count("*") + _SHRINKAGE
    )
    context_means = F.broadcast(
        materialize(observations.groupBy("context").agg(smoothed_mean.alias("usual")))
    )

    residuals = observations.join(context_means, "context").withColumn(
        "value", F.col("value") - F.col("usual")
    )
    model = fit_offsets(residuals, _ITERATIONS, _SHRINKAGE)
    prediction = F.coalesce("usual", F.lit(global_mean)) + F.col("residual")
    return model.predict(
        scoring_df.join(context_means, "context", "left"), "residual"
    ).withColumn("predicted", prediction)
