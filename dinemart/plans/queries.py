"""Report entry points: named queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart import defaults
from dinemart.plans import cuisines, diners, estimates, gaps, places, sales
from dinemart.schemas import PLACE_FEED, USER_FEED
from dinemart.session import materialize, new_scratch_path
from dinemart.sources.feeds import parse_valid_documents, flatten_visits
from dinemart.sources.tables import Tables
from dinemart.sources.versioned import VersionedTable


def top_places_by_sales(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.SALES_START,
    end: str = defaults.SALES_END,
    n: int = 3,
    ties: sales.TieStrategy = "first",
    keep_empty: bool = True,
) -> DataFrame:
    """Return the top `n` places by sales per cuisine in a period; by default, a null row if it has no sales."""
    tables = Tables(spark, data_dir)
    return sales.top_places(
        tables.places, tables.visits, start, end, n, ties=ties, keep_empty=keep_empty
    )


def nth_place_by_sales(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.SALES_START,
    end: str = defaults.SALES_END,
    n: int = 3,
    ties: sales.TieStrategy = "first",
    keep_empty: bool = True,
) -> DataFrame:
    """Return the place at sales rank `n` per cuisine in a period; by default, a null row if there is none."""
    tables = Tables(spark, data_dir)
    return sales.nth_place(
        tables.places, tables.visits, start, end, n, ties=ties, keep_empty=keep_empty
    )


def cuisine_sales_ranking(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.SALES_START,
    end: str = defaults.SALES_END,
) -> DataFrame:
    """Return the full sales ranking of places per cuisine in a period, under both tie strategies."""
    tables = Tables(spark, data_dir)
    return sales.rank_places_by_sales(tables.places, tables.visits, start, end)


def rolling_top_places(
    spark: SparkSession, data_dir: str, days: int = 7, n: int = 3
) -> DataFrame:
    """Return the top `n` places by sales per cuisine for each rolling window of `days` days."""
    tables = Tables(spark, data_dir)
    return sales.get_rolling_top_sellers(tables.places, tables.visits, days, n)


def weekly_rank_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each cuisine's weekly top `n` places with their week-over-week rank change."""
    tables = Tables(spark, data_dir)
    return sales.compute_weekly_rank_changes(tables.places, tables.visits, n)


def unusual_sales_days(
    spark: SparkSession, data_dir: str, min_days: int = 14, factor: float = 5
) -> DataFrame:
    """Detect outliers in each place's daily sales, to review before relying on a ranking."""
    return sales.detect_sales_outliers(Tables(spark, data_dir).visits, min_days, factor)


def mean_visit_gap_hours(
    spark: SparkSession,
    data_dir: str,
    day: str = defaults.VISIT_DAY,
    round_gaps: bool = True,
) -> DataFrame:
    """Compute the mean hours between each user's visits on `day`, rounding each gap first by default."""
    return gaps.compute_mean_gap_hours(
        Tables(spark, data_dir).visits, day, round_gaps=round_gaps
    )


def daily_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours between visits per user and day."""
    return gaps.compute_daily_gaps(Tables(spark, data_dir).visits)


def visit_gaps_across_days(
    spark: SparkSession, data_dir: str, day: str = defaults.VISIT_DAY
) -> DataFrame:
    """Compute gap statistics over all visits through `day` for users who dined on that day."""
    return gaps.compute_historical_gaps(Tables(spark, data_dir).visits, day)


def dining_outings(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 10_800
) -> DataFrame:
    """Sessionize each user's visits into outings, splitting on gaps longer than `max_gap_seconds`."""
    return gaps.sessionize_visits(Tables(spark, data_dir).visits, max_gap_seconds)


def sales_by_diner_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, diners and sales by budget, transport and activity, with all subtotals."""
    tables = Tables(spark, data_dir)
    return diners.aggregate_sales_by_segment(
        tables.users, tables.visits, ("budget", "transport", "activity")
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first visit."""
    return diners.compute_cohort_retention(Tables(spark, data_dir).visits)


def diner_value_scores(
    spark: SparkSession, data_dir: str, as_of: str = "2020-05-18"
) -> DataFrame:
    """Score each diner from 1 to 5 on recency, frequency and spend (RFM)."""
    tables = Tables(spark, data_dir)
    return diners.compute_rfm_scores(tables.users, tables.visits, as_of)


def favourite_cuisine_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's stated favourite cuisine with their most visited cuisine."""
    tables = Tables(spark, data_dir)
    return diners.compute_cuisine_loyalty(tables.users, tables.places, tables.visits)


def place_rating_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, diners, returning diners and the three mean ratings per place."""
    tables = Tables(spark, data_dir)
    return places.build_scorecards(tables.places, tables.visits)


def visits_outside_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits outside each place's listed opening hours, which suggest a stale listing."""
    tables = Tables(spark, data_dir)
    return places.count_visits_outside_hours(tables.places, tables.visits)


def cuisine_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places that serve each cuisine and the users who like it, by normalized cuisine name."""
    tables = Tables(spark, data_dir)
    return cuisines.compute_supply_and_demand(tables.places, tables.users)


def cuisine_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 3,
    min_share: float = 0.005,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules between users' favourite cuisines."""
    return cuisines.mine_association_rules(
        Tables(spark, data_dir).users, min_users, min_share, min_confidence
    )


def cuisine_sales_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales from stored and feed visits, by the cuisines each place served at the time."""
    tables = Tables(spark, data_dir)
    place_documents = parse_valid_documents(tables.archive(PLACE_FEED), PLACE_FEED)
    place_versions = materialize(
        place_documents.select("line_id", "delivered_at", "placeid", "servedcuisines")
    )
    feed_visits = flatten_visits(
        parse_valid_documents(tables.archive(USER_FEED), USER_FEED)
    )
    visits = tables.visits.unionByName(feed_visits.select(*tables.visits.columns))
    return cuisines.compute_point_in_time_sales(tables.places, place_versions, visits)


def approx_distinct_diners(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and overall distinct diners per cuisine from sketches written to `sketch_dir`."""
    tables = Tables(spark, data_dir)
    sketch_table = VersionedTable(
        spark, sketch_dir or new_scratch_path(spark, "diner-sketches")
    )
    sketch_table.write(estimates.diner_sketches(tables.places, tables.visits))
    return estimates.estimate_distinct_diners(sketch_table.read())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile bill per cuisine."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_bill_quantiles(tables.places, tables.visits)


def approx_busiest_places(
    spark: SparkSession, data_dir: str, one_in: int = 5_000
) -> DataFrame:
    """Return the places that account for at least 1 / `one_in` of all visits."""
    return estimates.find_busiest_places(Tables(spark, data_dir).visits, one_in)
