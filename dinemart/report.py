"""Summary report that answers the five recurring business questions in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart import defaults
from dinemart.functions.times import DateLike
from dinemart.plans import gaps, sales
from dinemart.recommend import favourites
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse


def build_summary_report(
    tables: Tables | Warehouse,
    start: DateLike = defaults.SALES_START,
    end: DateLike = defaults.SALES_END,
    day: DateLike = defaults.VISIT_DAY,
    userid: str = defaults.USER,
    n: int = 3,
) -> DataFrame:
    """Build the report with columns `question`, `subject`, `placeid`, `measure` and `position`.

    1. The top `n` places of each cuisine by sales from `start` to `end`.
    2. The place at rank `n` of each cuisine by sales over the same period.
    3. Each user's mean hours between visits on `day`.
    4. The `n` top-rated places for `userid`.
    5. The `n` top-rated places for `userid`, excluding those already visited.
    """
    users = tables.users
    places = tables.places
    visits = tables.visits
    null_col, userid_col = F.lit(None), F.lit(userid)
    results = [
        sales.top_places(places, visits, start, end, n),
        sales.nth_place(places, visits, start, end, n),
        gaps.compute_mean_gap_hours(visits, day).select(
            "userid", null_col, "avg_hours", null_col
        ),
        favourites.recommend_for_user(users, places, visits, userid, n).select(
            userid_col, "*"
        ),
        favourites.recommend_for_user(
            users, places, visits, userid, n, unvisited=True
        ).select(userid_col, "*"),
    ]
    numbered_results = (
        result.toDF("subject", "placeid", "measure", "position").select(
            F.lit(number).alias("question"), "*"
        )
        for number, result in enumerate(results, start=1)
    )
    return reduce(DataFrame.union, numbered_results)
