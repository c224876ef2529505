"""DuckDB equivalents of the bundled SQL statements, used as reference queries in tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import PLACE_CUISINES, TOTAL_SALES
from dinemart.plans.duckdb_sql import CUISINE_SALES_RANKING, SINGLE_DAY_GAPS, MEAN_GAP
from dinemart.recommend.duckdb_sql import SERVES_FAVOURITE, user_recommendations_sql

_SHARED_RANKS = f"SELECT cuisine, placeid, total_sales, shared_rank AS sales_rank FROM ({CUISINE_SALES_RANKING})"

TOP_PLACES_WITH_TIES = f"{_SHARED_RANKS} WHERE shared_rank <= 3"
NTH_PLACES_WITH_TIES = f"{_SHARED_RANKS} WHERE shared_rank = 10"
MEAN_OF_UNROUNDED_GAPS = (
    f"SELECT userid, {MEAN_GAP} AS avg_hours FROM {SINGLE_DAY_GAPS} GROUP BY userid"
)
TOP_RATED_IN_FAVOURITE_CUISINE = user_recommendations_sql(SERVES_FAVOURITE, 10)
TOP_UNVISITED_IN_FAVOURITE_CUISINE = user_recommendations_sql(
    SERVES_FAVOURITE, 10, unvisited=True
)

CUISINE_SALES_BY_BUDGET = f"""
SELECT cuisine, budget, count(*) AS visits, {TOTAL_SALES} AS total_sales
FROM visit_fact JOIN user_dim USING (userid) JOIN {PLACE_CUISINES} USING (placeid)
WHERE visitdt BETWEEN '2020-05-09' AND '2020-05-10'
GROUP BY ALL
"""
