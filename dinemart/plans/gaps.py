"""Gap statistics and sessionization for each user's consecutive visits.

A shared account can have an unbounded number of visits. To avoid sorting them all in one task,
they are pre-aggregated into days or intraday buckets, whose size is bounded by their duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.money import cents, sum_cents, total_sales
from dinemart.functions.numbers import divide_half_up
from dinemart.functions.times import (
    SECONDS_PER_HOUR,
    DateLike,
    as_date,
    clock_seconds,
    from_clock_seconds,
)
from dinemart.operators.hot import HOT_KEY_ROW_THRESHOLD, apply_by_group_size
from dinemart.operators.joins import skew_join
from dinemart.operators.ranking import require_positive
from dinemart.operators.spread import spread
from dinemart.plans.common import parse_user_visit_times

# Reported instead of a gap in hours for users with a single visit.
SINGLE_VISIT_SENTINEL = -9994.0

_SECONDS_PER_HUNDREDTH_HOUR = SECONDS_PER_HOUR // 100


def aggregate_user_days(visits: DataFrame) -> DataFrame:
    """Count `visits` and collect their sorted, distinct `seconds` per `userid` and `visit_day`.

    Each array is bounded by the 86,400 seconds in a day, regardless of the number of visits.
    """
    return (
        _to_visit_spans(visits)
        .groupBy("userid", "visit_day")
        .agg(
            F.count("*").alias("visits"),
            F.sort_array(F.collect_set("second")).alias("seconds"),
        )
    )


def consecutive_gaps(seconds_col: str = "seconds") -> Column:
    """Return the differences between consecutive elements of a sorted array."""
    next_seconds = F.slice(seconds_col, 2, F.array_size(seconds_col))
    return F.transform(
        next_seconds, lambda second, index: second - F.col(seconds_col)[index]
    )


def avg_gap_hours_column(total_seconds: Column) -> Column:
    """Build `avg_hours`, the mean of the `visits` - 1 gaps in hours, rounded half up to two decimals."""
    gap_count = F.col("visits") - 1
    hundredths = divide_half_up(total_seconds, gap_count * _SECONDS_PER_HUNDREDTH_HOUR)
    return (
        F.when(gap_count > 0, hundredths / 100)
        .otherwise(SINGLE_VISIT_SENTINEL)
        .alias("avg_hours")
    )


def compute_daily_gaps(visits: DataFrame) -> DataFrame:
    """Compute the mean gap between visits per user and day.

    The gaps sum to the time between the first and last visit, so a single aggregation is enough.
    """
    span = (F.max("second") - F.min("second")).alias("span")
    user_days = (
        _to_visit_spans(visits)
        .groupBy("userid", "visit_day")
        .agg(F.count("*").alias("visits"), span)
    )
    return user_days.select(
        "userid", "visit_day", "visits", avg_gap_hours_column(F.col("span"))
    )


def compute_mean_gap_hours(
    visits: DataFrame, day: DateLike, *, round_gaps: bool = True
) -> DataFrame:
    """Compute each user's mean gap between visits on `day`, reading only that day's partition.

    If `round_gaps` is set, each gap in hours is rounded to two decimals before averaging.
    """
    day_visits = _to_visit_spans(
        visits.filter(F.col("visitdt") == as_date(day).isoformat())
    )
    if round_gaps:
        agg_expr = F.sort_array(F.collect_set("second")).alias("seconds")
        total_seconds = F.aggregate(
            consecutive_gaps(),
            F.lit(0).cast("long"),
            lambda acc, gap: acc + _round_to_hundredth_hour(gap),
        )
    else:
        agg_expr = (F.max("second") - F.min("second")).alias("span")
        total_seconds = F.col("span")
    return (
        day_visits.groupBy("userid")
        .agg(F.count("*").alias("visits"), agg_expr)
        .select("userid", avg_gap_hours_column(total_seconds))
    )


def compute_historical_gaps(visits: DataFrame, day: DateLike) -> DataFrame:
    """Compute the mean, median and maximum gap through `day` for users who dined on that day.

    Gaps that cross midnight are included. The exact median is safe even for hot keys: Spark keeps
    one counter per distinct gap, and gaps that sum to t seconds have fewer than sqrt(2t) distinct values.
    """
    day = F.lit(as_date(day))
    user_window = Window.partitionBy("userid").orderBy("visit_day")
    overnight_gap = F.col("seconds")[0] - F.lag(F.element_at("seconds", -1)).over(
        user_window
    )
    gaps = (
        aggregate_user_days(visits)
        .filter(F.col("visit_day") <= day)
        .withColumn("overnight", overnight_gap)
        .withColumn("last_day", F.max("visit_day").over(Window.partitionBy("userid")))
        .filter(F.col("last_day") == day)
        .select(
            "userid",
            F.explode(F.array_append(consecutive_gaps(), F.col("overnight"))).alias(
                "gap"
            ),
        )
    )

    def to_hours(seconds: Column, alias: str) -> Column:
        return F.coalesce(
            seconds / SECONDS_PER_HOUR, F.lit(SINGLE_VISIT_SENTINEL)
        ).alias(alias)

    return gaps.groupBy("userid").agg(
        F.count("gap").alias("gaps"),
        to_hours(F.avg("gap"), "avg_hours"),
        to_hours(F.median("gap"), "median_hours"),
        to_hours(F.max("gap"), "max_hours"),
    )


def sessionize_visits(
    visits: DataFrame,
    max_gap_seconds: int,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Group each user's visits into sessions (outings), numbered chronologically.

    A gap longer than `max_gap_seconds` starts a new session. For users with more than
    `hot_key_threshold` visits, time is split into buckets of that length. A bucket cannot contain
    more than one session, so the buckets are sessionized and then joined back to the visits.
    """
    require_positive(max_gap_seconds)

    def sessionize_by_visit(df: DataFrame) -> DataFrame:
        second = F.col("second")
        partitioned_visits = spread(
            _to_visit_spans(df).select("userid", "placeid", "salesamount", "second"),
            ["userid"],
            visits.count(),
        )
        sessionized_visits = _assign_outing_numbers(
            partitioned_visits.withColumns({"first": second, "last": second}),
            max_gap_seconds,
        )
        return _aggregate_outings(
            sessionized_visits.withColumns({"visits": F.lit(1), "cents": cents()})
        )

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        bucketed_visits = _to_visit_spans(df).withColumn(
            "slot", F.floor(F.col("second") / max_gap_seconds)
        )
        bucket_spans = bucketed_visits.groupBy("userid", "slot").agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        )
        place_totals = bucketed_visits.groupBy("userid", "slot", "placeid").agg(
            F.count("*").alias("visits"), sum_cents(cents())
        )
        return _aggregate_outings(
            skew_join(
                place_totals,
                _assign_outing_numbers(bucket_spans, max_gap_seconds),
                ["userid", "slot"],
            )
        )

    user_visits = visits.filter(F.col("userid").isNotNull())
    return apply_by_group_size(
        user_visits,
        ["userid"],
        ordinary=sessionize_by_visit,
        hot=sessionize_by_bucket,
        hot_rows=hot_key_threshold,
    )


def _assign_outing_numbers(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Assign a per-user session number, `outing`, to each time span from `first` to `last`."""
    user_window = Window.partitionBy("userid").orderBy("first")
    is_same_session = (
        F.col("first") - F.lag("last").over(user_window) <= max_gap_seconds
    )
    flagged_spans = spans.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
    return flagged_spans.withColumn(
        "outing", F.sum("starts").over(user_window).cast("int")
    )


def _aggregate_outings(sessionized_visits: DataFrame) -> DataFrame:
    return sessionized_visits.groupBy("userid", "outing").agg(
        from_clock_seconds(F.min("first")).alias("started_at"),
        from_clock_seconds(F.max("last")).alias("ended_at"),
        F.sum("visits").alias("visits"),
        F.count_distinct("placeid").alias("places"),
        total_sales(sum_cents()),
    )


def _to_visit_spans(visits: DataFrame) -> DataFrame:
    time_cols = {
        "visit_day": F.to_date("visit_time"),
        "second": clock_seconds("visit_time"),
    }
    return parse_user_visit_times(visits).withColumns(time_cols)


def _round_to_hundredth_hour(seconds: Column) -> Column:
    """Round `seconds` half up to the nearest hundredth of an hour. The result is in seconds."""
    return (
        divide_half_up(seconds, _SECONDS_PER_HUNDREDTH_HOUR)
        * _SECONDS_PER_HUNDREDTH_HOUR
    )
