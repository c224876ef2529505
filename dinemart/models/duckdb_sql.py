"""DuckDB reference SQL for tests: expected output for the debiased ratings and ground truth for other models."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    DATED_VISITS,
    PLACE_CUISINES,
    TIMED_VISITS,
    parse_number_in_range,
)

_RATING = parse_number_in_range("restrating", 1, 5)


def _offset_step(step: int) -> str:
    return f"""places_{step} AS MATERIALIZED (
        SELECT placeid, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM rated JOIN users_{step - 1} USING (userid) GROUP BY placeid
    ), users_{step} AS MATERIALIZED (
        SELECT userid, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM rated JOIN places_{step} USING (placeid) GROUP BY userid
    )"""


DEBIASED_PLACE_RATINGS = f"""
WITH rated AS MATERIALIZED (
    SELECT userid, placeid, {_RATING} AS rating, avg(rating) OVER () AS mean
    FROM visit_fact SEMI JOIN user_dim USING (userid) SEMI JOIN place_dim USING (placeid)
    WHERE rating IS NOT NULL
),
users_0 AS (SELECT userid, 0 AS shift FROM user_dim),
{", ".join(_offset_step(step) for step in range(1, 11))}
SELECT placeid, count(*) AS ratings, avg(rating) AS raw_rating, any_value(mean + shift) AS fair_rating
FROM rated JOIN places_10 USING (placeid)
GROUP BY placeid
"""

VISITS_OF_KNOWN_USERS = f"""
SELECT
    userid, placeid, visitdate, visit_time, {_RATING} AS rating,
    if(isfinite(salesamount) AND salesamount > 0, salesamount::DOUBLE, NULL) AS amount,
    coalesce(placeid IN (SELECT placeid FROM place_dim), false) AS at_known_place
FROM {TIMED_VISITS} SEMI JOIN user_dim USING (userid)
"""

DAILY_CUISINE_VISITS = f"""
SELECT cuisine, visit_day, count(*) AS visits FROM {DATED_VISITS} JOIN {PLACE_CUISINES} USING (placeid) GROUP BY ALL
"""

DINER_HABITS = f"""
SELECT
    userid,
    count(*) AS visits,
    avg(salesamount::DOUBLE) FILTER (isfinite(salesamount) AND salesamount > 0) AS mean_amount,
    avg({_RATING}) AS mean_rating
FROM visit_fact SEMI JOIN user_dim USING (userid)
GROUP BY userid
HAVING mean_amount IS NOT NULL AND mean_rating IS NOT NULL
"""
