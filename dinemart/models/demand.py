"""Forecast next week's visits per cuisine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.times import DateLike, as_date
from dinemart.plans.common import parse_visit_dates, join_place_cuisines
from dinemart.session import materialize

# Lookback window of the simple average used as the forecast baseline.
FLAT_DAYS = 28

# Half-life of the exponential decay applied to each day's weight. Weights never reach zero.
HALF_LIFE_DAYS = 21

# Daily visit count at which a cuisine's own weekly pattern and the overall pattern are weighted equally.
_EVEN_WEIGHT_VISITS = 2_000


def forecast_weekly_visits(
    places: DataFrame, visits: DataFrame, first_day: DateLike
) -> DataFrame:
    """Forecast `predicted_visits` per cuisine for the seven days from `first_day`, using all earlier days.

    Low-volume cuisines rely on their median share of the weekday's median total, and high-volume ones
    on their own median count. These are recency-weighted medians, so outliers such as a festival or a
    duplicate load do not carry over. A day with no visits at all is treated as missing data.
    `flat_visits`, the simple daily mean over the last `FLAT_DAYS`, is included as a baseline.
    """
    first_day = as_date(first_day)
    history = visits.filter(F.col("visitdt") < first_day.isoformat())
    place_counts = parse_visit_dates(history.groupBy("visitdt", "placeid").count())
    age = F.datediff(F.lit(first_day), "visit_day").alias("age")
    counts = materialize(
        join_place_cuisines(place_counts, places)
        .groupBy("cuisine", age)
        .agg(F.sum("count").alias("visits"))
    )

    daily_totals = counts.groupBy("age").agg(F.sum("visits").alias("total"))
    day_weight = F.floor(1_000_000 * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)) + 1
    daily_totals = daily_totals.withColumns(
        {"days_ahead": F.pmod(-F.col("age"), F.lit(7)), "weight": day_weight}
    )
    weekday_totals = daily_totals.groupBy("days_ahead").agg(
        _weighted_median("total").alias("total"), F.sum("weight").alias("weight")
    )
    baseline = (
        F.sum(F.when(F.col("age") <= FLAT_DAYS, F.col("visits")).otherwise(0))
        / FLAT_DAYS
    )
    forecast_grid = (
        counts.groupBy("cuisine")
        .agg(baseline.alias("flat_visits"))
        .withColumn("days_ahead", F.explode(F.lit(list(range(7)))))
        .join(weekday_totals, "days_ahead", "left")
    )
    medians = (
        _build_weighted_history(
            counts.join(daily_totals, "age"), forecast_grid.dropna(subset="weight")
        )
        .withColumn(
            "share", _weighted_median("share").over(Window.partitionBy("cuisine"))
        )
        .groupBy("cuisine", "days_ahead", "share")
        .agg(_weighted_median("visits").alias("own"))
    )
    blend_weight = F.col("own") / (F.col("own") + _EVEN_WEIGHT_VISITS)
    forecast = blend_weight * F.col("own") + (1 - blend_weight) * F.col(
        "share"
    ) * F.col("total")
    return forecast_grid.join(medians, ["cuisine", "days_ahead"], "left").select(
        "cuisine",
        F.date_add(F.lit(first_day), "days_ahead").alias("visit_day"),
        F.coalesce(forecast, F.lit(0.0)).alias("predicted_visits"),
        "flat_visits",
    )


def _weighted_median(col_name: str) -> Column:
    return F.percentile(col_name, 0.5, F.col("weight"))


def _build_weighted_history(observed: DataFrame, forecast_grid: DataFrame) -> DataFrame:
    """Return daily `visits`, `share` and `weight` per cuisine, with zero-visit days merged into one row per weekday."""
    keys = ["cuisine", "days_ahead"]
    negated_weights = observed.select(*keys, (-F.col("weight")).alias("weight"))
    zero_visit_days = (
        forecast_grid.select(*keys, "weight")
        .union(negated_weights)
        .groupBy(*keys)
        .agg(F.lit(0), F.lit(0.0), F.sum("weight"))
    )
    share = (F.col("visits") / F.col("total")).alias("share")
    return observed.select(*keys, "visits", share, "weight").union(zero_visit_days)
