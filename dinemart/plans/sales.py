"""Sales rankings of places by cuisine.

Visits are always aggregated per place before the join with the place dimension. A high-volume place
is then one row, and a place with thirty cuisines fans out to thirty rows rather than thirty per visit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.money import (
    cents,
    cents_as_double,
    finite_or_null,
    sum_cents,
    total_sales,
)
from dinemart.functions.times import DateLike, as_date, week_start
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.operators.ordered import with_row_number
from dinemart.operators.ranking import require_positive, top_k
from dinemart.operators.spread import spread
from dinemart.plans.common import (
    parse_visit_dates,
    join_place_cuisines,
    explode_served_cuisines,
)
from dinemart.session import materialize

TieStrategy = Literal["first", "shared"]

# Visit volume is measured per hash bucket, which bounds the collected counts regardless of the number of places.
_PLACE_BUCKETS = 1024

# A daily total is shuffled twice and is wider than a raw row, so pre-aggregation pays off above this many visits.
_BUSY_DAY_VISITS = 3


def sales_rank_order() -> list[Column]:
    """Return the sort order for sales rankings. Places with no valid sales amount sort last.

    Wide decimals are slow to compare, so they only break ties between equal doubles.
    """
    return [cents_as_double().desc_nulls_last(), F.desc("cents"), F.asc("placeid")]


def aggregate_period_sales(
    places: DataFrame, visits: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Aggregate `visits` and `cents` from `start` to `end`, returning one row per place and cuisine."""
    in_period = F.col("visitdt").between(
        as_date(start).isoformat(), as_date(end).isoformat()
    )
    totals = (
        visits.filter(in_period)
        .groupBy("placeid")
        .agg(F.count("*").alias("visits"), sum_cents(cents()))
    )
    return join_place_cuisines(totals, places)


def daily_sales(visits: DataFrame) -> DataFrame:
    """Sum `cents` per place and valid `visit_day`."""
    totals = (
        visits.filter(F.col("placeid").isNotNull())
        .groupBy("visitdt", "placeid")
        .agg(sum_cents(cents()))
    )
    return parse_visit_dates(totals).select("visit_day", "placeid", "cents")


def get_top_sellers(sales: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` places by `cents` in each group, breaking ties by ascending place id."""
    ranked = top_k(sales, group_cols, sales_rank_order(), n, "sales_rank")
    return ranked.select(*group_cols, "placeid", total_sales(), "sales_rank")


def top_places(
    places: DataFrame,
    visits: DataFrame,
    start: DateLike,
    end: DateLike,
    n: int,
    *,
    ties: TieStrategy = "first",
    keep_empty: bool = True,
) -> DataFrame:
    """Return the `n` best-selling places per cuisine from `start` to `end` inclusive.

    `ties="first"` breaks ties by place id, while `"shared"` assigns a dense rank.
    With `keep_empty`, a cuisine with no sales gets one row of nulls.
    """
    top_sellers = _top_n_per_cuisine(
        aggregate_period_sales(places, visits, start, end), n, ties
    )
    return _include_all_cuisines(top_sellers, places) if keep_empty else top_sellers


def nth_place(
    places: DataFrame,
    visits: DataFrame,
    start: DateLike,
    end: DateLike,
    n: int,
    *,
    ties: TieStrategy = "first",
    keep_empty: bool = True,
) -> DataFrame:
    """Return the place at rank `n` for each cuisine. See `top_places` for the options."""
    nth = top_places(places, visits, start, end, n, ties=ties, keep_empty=False).filter(
        F.col("sales_rank") == n
    )
    return _include_all_cuisines(nth, places) if keep_empty else nth


def rank_places_by_sales(
    places: DataFrame, visits: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Rank places within each cuisine under both tie strategies and compute their share of its sales."""
    sales = aggregate_period_sales(places, visits, start, end)
    ranked = with_row_number(sales, ["cuisine"], sales_rank_order(), "sales_rank")
    dense_ranks = with_row_number(
        _get_distinct_totals(ranked), ["cuisine"], [F.desc("cents")], "shared_rank"
    )
    cuisine_totals = ranked.groupBy("cuisine").agg(
        cents_as_double(sum_cents()).alias("cuisine_cents")
    )
    share = F.when(
        F.col("cuisine_cents") > 0, cents_as_double() / F.col("cuisine_cents")
    )
    return skew_join(
        _join_on_totals(ranked, dense_ranks), cuisine_totals, ["cuisine"]
    ).select(
        "cuisine",
        "placeid",
        "visits",
        total_sales(),
        F.col("sales_rank").cast("int"),
        F.col("shared_rank").cast("int"),
        share.alias("sales_share"),
    )


def get_rolling_top_sellers(
    places: DataFrame, visits: DataFrame, window_days: int, n: int
) -> DataFrame:
    """Return the top `n` places per cuisine and rolling window of `window_days` days, keyed by its end date."""
    period_end = F.date_add("visit_day", "days_later").alias("period_end")
    sales = (
        # Partition by place before exploding, so each row is shuffled once instead of `window_days` times.
        _partition_sales_by_place(visits, require_positive(window_days))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("placeid", period_end)
        .agg(sum_cents())
    )
    # No hot keys remain, so the cuisine join and top-n pruning run in the same tasks as the aggregation.
    return get_top_sellers(
        sales.join(explode_served_cuisines(places), "placeid"),
        ["period_end", "cuisine"],
        n,
    )


def compute_weekly_rank_changes(
    places: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    """Return the weekly top `n` places per cuisine with their previous week's rank, even if outside the top `n`.

    The previous rank is the count of places that sort at or before the place. This avoids fully sorting
    any week: each place is only compared with the following week's top `n`.
    """
    group_cols = ["week_start", "cuisine"]
    key_cols = [*group_cols, "placeid"]
    week = week_start("visit_day").alias("week_start")
    sales = materialize(
        join_place_cuisines(
            parse_visit_dates(visits).groupBy("placeid", week).agg(sum_cents(cents())),
            places,
        )
    )
    top_sellers = materialize(get_top_sellers(sales, group_cols, n))

    high = F.col("cents.high")
    low = F.col("cents.low")
    sort_key = F.struct(low.isNull(), -high, -low, "placeid").alias("standing")
    previous_week = sales.withColumn("week_start", F.date_add("week_start", 7)).select(
        *key_cols, sort_key
    )
    top_previous_sales = materialize(
        previous_week.join(
            broadcast_if_small(top_sellers.select(*key_cols)), key_cols, "left_semi"
        )
    )
    all_previous_sales = previous_week.select(
        *group_cols, F.col("standing").alias("rival")
    )
    previous_ranks = (
        skew_join(
            all_previous_sales, broadcast_if_small(top_previous_sales), group_cols
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*key_cols)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_sellers.join(previous_ranks, key_cols, "left").withColumn(
        "rank_gain", F.col("previous_rank") - F.col("sales_rank")
    )


def detect_sales_outliers(
    visits: DataFrame, min_days: int, mad_threshold: float
) -> DataFrame:
    """Find days when a place's sales are over `mad_threshold` median absolute deviations (MAD) from its median.

    The median and MAD are robust to outliers and use only days with a valid sales amount. A place needs
    at least `min_days` such days and a nonzero MAD. The window functions process one row per day.
    """
    valid_visits = visits.filter(
        F.col("placeid").isNotNull() & finite_or_null().isNotNull()
    )
    daily_totals = parse_visit_dates(
        valid_visits.groupBy("visitdt", "placeid").agg(
            F.count("*").alias("visits"), sum_cents(cents())
        )
    )
    # Whole, half and quarter cents are exactly representable as doubles.
    place_window = Window.partitionBy("placeid")
    deviation = cents_as_double() - F.col("usual")
    mad = F.col("spread")
    return (
        daily_totals.withColumns(
            {
                "days": F.count("*").over(place_window),
                "usual": F.median(cents_as_double()).over(place_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(F.abs(deviation)).over(place_window))
        .filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold))
        .select(
            "placeid",
            "visit_day",
            "visits",
            total_sales(),
            (F.col("usual") / 100).alias("usual_sales"),
            (mad / 100).alias("usual_deviation"),
            (deviation / mad).alias("score"),
        )
    )


def _partition_sales_by_place(visits: DataFrame, fanout: int) -> DataFrame:
    """Partition `visit_day`, `placeid` and `cents` by place, sizing partitions for `fanout` copies of each row.

    High-volume places are pre-aggregated per day to remove hot keys. Other rows pass through as is, since
    aggregating them would add a shuffle and merge few rows. The totals are the same either way.
    """
    bucket = F.pmod(F.xxhash64("placeid"), F.lit(_PLACE_BUCKETS))
    place_days = F.approx_count_distinct(F.xxhash64("placeid", "visitdt"), rsd=0.1)
    bucket_counts = (
        visits.groupBy(bucket)
        .agg(F.count("*"), place_days)
        .toDF("bucket", "visits", "place_days")
        .collect()
    )
    is_high_volume = bucket.isin(
        [
            row.bucket
            for row in bucket_counts
            if row.visits > _BUSY_DAY_VISITS * row.place_days
        ]
    )

    raw_sales = parse_visit_dates(
        visits.filter(~is_high_volume).dropna(subset="placeid")
    ).select("visit_day", "placeid", "salesamount")
    combined = daily_sales(visits.filter(is_high_volume)).unionByName(
        raw_sales, allowMissingColumns=True
    )
    partitioned = spread(
        combined, ["placeid"], fanout * sum(row.visits for row in bucket_counts)
    )
    return partitioned.select(
        "visit_day", "placeid", F.coalesce("cents", cents()).alias("cents")
    )


def _top_n_per_cuisine(sales: DataFrame, n: int, ties: TieStrategy) -> DataFrame:
    if ties == "first":
        return get_top_sellers(sales, ["cuisine"], n)
    if ties == "shared":
        dense_ranks = top_k(
            _get_distinct_totals(sales), ["cuisine"], [F.desc("cents")], n, "sales_rank"
        )
        return _join_on_totals(sales, dense_ranks).select(
            "cuisine", "placeid", total_sales(), "sales_rank"
        )
    raise ValueError(f"ties must be 'first' or 'shared', got {ties!r}")


def _get_distinct_totals(sales: DataFrame) -> DataFrame:
    """Return the distinct totals per cuisine. Ranking these avoids a skewed task when many places tie."""
    return sales.select("cuisine", "cents").distinct()


def _join_on_totals(sales: DataFrame, dense_ranks: DataFrame) -> DataFrame:
    return skew_join(sales, dense_ranks, ["cuisine", "cents"])


def _include_all_cuisines(ranked: DataFrame, places: DataFrame) -> DataFrame:
    return (
        explode_served_cuisines(places)
        .select("cuisine")
        .distinct()
        .join(ranked, "cuisine", "left")
    )
