"""DuckDB reference queries for the final output of the streaming jobs, used in tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    PLACE_CUISINES,
    TIMED_VISITS,
    TOTAL_SALES,
    mean_rating,
    parse_number,
)
from dinemart.loads.duckdb_sql import LOAD_USERS_AND_VISITS
from dinemart.plans.duckdb_sql import INTRADAY_GAPS, MEAN_GAP, period_sales_ranks_sql

LOADED_USER_TOTALS = f"""
SELECT userid, favcuisine, budget, dw_created_ts, visit_rows, total_sales FROM ({LOAD_USERS_AND_VISITS})
"""

DEDUPLICATED_VISITS = f"""
SELECT userid, placeid, visit_time, restrating, salesamount
FROM {TIMED_VISITS}
WHERE userid IS NOT NULL AND placeid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY userid, placeid, visit_time ORDER BY dw_created_ts, restrating NULLS FIRST, salesamount NULLS FIRST
)
"""

DAILY_TOP_PLACES = f"SELECT * FROM {period_sales_ranks_sql('visit_day', 'visit_day')} WHERE sales_rank <= 3"

HOURLY_CUISINE_SALES = f"""
SELECT cuisine, date_trunc('hour', visit_time) AS hour_start, count(*) AS visits, {TOTAL_SALES} AS total_sales
FROM {TIMED_VISITS} JOIN {PLACE_CUISINES} USING (placeid)
WHERE dw_created_ts BETWEEN visit_time AND visit_time + INTERVAL 72 HOURS
GROUP BY ALL
"""

MEAN_AND_LONGEST_GAPS = f"""
SELECT
    userid, visit_time::DATE AS visit_day, count(*) AS visits, {MEAN_GAP} AS avg_hours,
    max(gap) AS longest_gap_seconds
FROM {INTRADAY_GAPS}
GROUP BY ALL
"""

TOP_RATED_PLACES = f"""
SELECT
    cuisine, placeid, {mean_rating()} AS avg_rating, count({parse_number("restrating")}) AS ratings,
    row_number() OVER (PARTITION BY cuisine ORDER BY avg_rating DESC NULLS LAST, placeid)::INTEGER AS rating_rank
FROM visit_fact JOIN {PLACE_CUISINES} USING (placeid)
GROUP BY cuisine, placeid
QUALIFY rating_rank <= 10
"""
