"""DuckDB SQL reference queries that compute the expected results of the loads for tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    AMOUNT,
    DATED_VISITS,
    TOTAL_SALES,
    mean_rating,
    parse_number,
)
from dinemart.plans.duckdb_sql import (
    MEAN_VISIT_GAP_HOURS,
    NTH_PLACE_BY_SALES,
    TOP_PLACES_BY_SALES,
)
from dinemart.recommend.duckdb_sql import RECOMMEND_PLACES, RECOMMEND_UNVISITED_PLACES
from dinemart.schemas import TABLE_SCHEMAS
from dinemart.sources.duckdb_sql import (
    DELIVERED_VISITS,
    LOADED_PLACES,
    LOADED_USERS,
    LOADED_VISITS,
    PLACE_LINES,
    USER_LINES,
    latest_records_sql,
)

CREATE_STAR_SCHEMA = " UNION ALL ".join(
    f"""
    SELECT
        '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        {column == "visitdt"} AS is_partition, count(*) AS row_count,
        count(*) - count({"nullif(visitdt, '')" if column == "visitdt" else column}) AS null_count
    FROM {table}
    """
    for table, schema in TABLE_SCHEMAS.items()
    for position, column in enumerate(schema.names, start=1)
)

LOAD_PLACES = f"SELECT * FROM {LOADED_PLACES}"

LOAD_USERS_AND_VISITS = f"""
SELECT users.*, coalesce(visit_rows, 0) AS visit_rows, coalesce(visit_days, 0) AS visit_days, total_sales
FROM {LOADED_USERS} users
LEFT JOIN (
    SELECT
        userid, count(*) AS visit_rows, count(DISTINCT nullif(visitdt, '')) AS visit_days,
        {TOTAL_SALES} AS total_sales
    FROM {LOADED_VISITS}
    GROUP BY userid
) USING (userid)
"""

RESUME_USER_LOAD = f"""
SELECT table_name, dw_created_ts, count(*) AS row_count, count(DISTINCT userid) AS user_count
FROM (
    SELECT 'user_dim' AS table_name, dw_created_ts, userid FROM {LOADED_USERS}
    UNION ALL
    SELECT 'visit_fact', dw_created_ts, userid FROM {LOADED_VISITS}
)
GROUP BY ALL
"""

FIRST_LOAD_STAR = f"""
SELECT
    table_name, dw_created_ts, count(*) AS row_count, count(DISTINCT id) AS key_count,
    coalesce(sum(entries), 0)::BIGINT AS cuisine_entries
FROM (
    SELECT 'place_dim' AS table_name, dw_created_ts, placeid AS id, len(servedcuisines) AS entries
    FROM {latest_records_sql(PLACE_LINES, "placeid")}
    UNION ALL
    SELECT 'user_dim', dw_created_ts, userid, len(favcuisine) FROM {latest_records_sql(USER_LINES, "userid")}
    UNION ALL
    SELECT 'visit_fact', dw_created_ts, userid, 0 FROM {DELIVERED_VISITS}
)
GROUP BY ALL
"""

LOAD_AND_REPORT = f"""
WITH place_dim AS MATERIALIZED {LOADED_PLACES},
user_dim AS MATERIALIZED {LOADED_USERS},
visit_fact AS MATERIALIZED {LOADED_VISITS}
SELECT 1 AS question, cuisine AS subject, placeid, total_sales AS measure, sales_rank AS position
FROM ({TOP_PLACES_BY_SALES})
UNION ALL SELECT 2, * FROM ({NTH_PLACE_BY_SALES})
UNION ALL SELECT 3, userid, NULL, avg_hours, NULL FROM ({MEAN_VISIT_GAP_HOURS})
UNION ALL SELECT 4, 'U1042', * FROM ({RECOMMEND_PLACES})
UNION ALL SELECT 5, 'U1042', * FROM ({RECOMMEND_UNVISITED_PLACES})
"""

FLATTEN_USER_VISITS = f"SELECT * FROM {DELIVERED_VISITS}"

APPEND_NEW_VISITS = f"""
SELECT * EXCLUDE (line_id, position)
FROM {DELIVERED_VISITS} sent
ANTI JOIN visit_fact held
    ON sent.userid = held.userid
    AND sent.placeid IS NOT DISTINCT FROM held.placeid
    AND sent.visitdate IS NOT DISTINCT FROM held.visitdate
    AND sent.visitdt IS NOT DISTINCT FROM nullif(held.visitdt, '')
QUALIFY row_number() OVER (PARTITION BY userid, placeid, visitdate ORDER BY dw_created_ts, line_id, position) = 1
"""


def _list_difference(left: str, right: str) -> str:
    not_in_right = f"lambda name: NOT list_contains(coalesce({right}, []), name)"
    return (
        f"list_sort(list_filter(list_distinct(coalesce({left}, [])), {not_in_right}))"
    )


_CHANGED_COLUMNS = ", ".join(
    f"if(change = 'update' AND now.{name} IS DISTINCT FROM earlier.{name}, '{name}', NULL)"
    for name in ("servedcuisines", "acceptedpayments", "openhours", "parkingtype")
)

PLACE_CHANGE_LOG = f"""
SELECT
    line_id, placeid, dw_created_ts AS delivered_at,
    CASE
        WHEN earlier IS NULL THEN 'insert' WHEN now IS DISTINCT FROM earlier THEN 'update' ELSE 'unchanged'
    END AS change,
    list_sort(list_distinct([{_CHANGED_COLUMNS}])) AS changed_columns,
    {_list_difference("now.servedcuisines", "earlier.servedcuisines")} AS cuisines_added,
    {_list_difference("earlier.servedcuisines", "now.servedcuisines")} AS cuisines_removed
FROM (
    SELECT
        *,
        struct_pack(servedcuisines, acceptedpayments, openhours, parkingtype) AS now,
        lag(now) OVER (PARTITION BY placeid ORDER BY line_id IS NOT NULL, dw_created_ts, line_id) AS earlier
    FROM (FROM {PLACE_LINES} UNION ALL BY NAME FROM place_dim)
)
WHERE line_id IS NOT NULL
"""

USER_PROFILE_HISTORY = f"""
SELECT
    userid, row_number() OVER kept::INTEGER AS version, favourite, budget, transport,
    dw_created_ts AS valid_from, lead(dw_created_ts) OVER kept AS valid_to
FROM (
    SELECT *, favcuisine[1] AS favourite
    FROM (FROM {USER_LINES} UNION ALL BY NAME FROM user_dim)
    QUALIFY [favourite, budget, transport] IS DISTINCT FROM
        lag([favourite, budget, transport])
        OVER (PARTITION BY userid ORDER BY line_id IS NOT NULL, dw_created_ts, line_id)
)
WINDOW kept AS (PARTITION BY userid ORDER BY line_id IS NOT NULL, dw_created_ts, line_id)
"""

DEDUPE_VISIT_FACT = f"""
SELECT
    visitdt, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    (sum({AMOUNT}) FILTER (kept))::DOUBLE AS total_sales
FROM (
    SELECT *, userid IS NULL OR placeid IS NULL OR visitdate IS NULL OR 1 = row_number() OVER (
        PARTITION BY visitdt, userid, placeid, visitdate ORDER BY dw_created_ts DESC, {AMOUNT} DESC NULLS LAST
    ) AS kept
    FROM (SELECT * REPLACE (nullif(visitdt, '') AS visitdt) FROM visit_fact)
)
GROUP BY visitdt
"""

REFRESH_DAILY_PLACE_SALES = f"""
SELECT visit_day, placeid, count(*) AS visits, {TOTAL_SALES} AS total_sales, max(dw_created_ts) AS last_loaded
FROM {DATED_VISITS}
WHERE placeid IS NOT NULL
GROUP BY ALL
"""

REFRESH_PLACE_RATINGS = f"""
SELECT
    placeid, {mean_rating()} AS avg_rating, count({parse_number("restrating")}) AS ratings,
    max(dw_created_ts) AS last_loaded
FROM visit_fact
WHERE placeid IS NOT NULL
GROUP BY placeid
"""

LOADED_VISITS_PER_DATE = f"SELECT nullif(visitdt, '') AS visitdt, count(*) AS visits FROM {LOADED_VISITS} GROUP BY 1"

EXPORTED_DOCUMENTS = """
SELECT
    userid,
    coalesce(visit_fact.dw_created_ts, user_dim.dw_created_ts) AS loaded_at,
    count(visit_fact.dw_created_ts) AS visit_count,
    coalesce(list(placeid ORDER BY placeid) FILTER (placeid IS NOT NULL), []) AS placeids
FROM user_dim LEFT JOIN visit_fact USING (userid)
GROUP BY ALL
"""

PURGE_LAPSED_USERS = f"""
WITH active AS (
    SELECT userid FROM (FROM user_dim UNION ALL BY NAME FROM visit_fact) WHERE dw_created_ts >= '2020-04-18'
),
purged AS (
    SELECT userid, true AS is_profile, NULL AS salesamount FROM user_dim SEMI JOIN active USING (userid)
    UNION ALL
    SELECT CASE WHEN userid IN (FROM active) THEN userid END, false, salesamount FROM visit_fact
)
SELECT
    userid, bool_or(is_profile) AS has_profile, count(*) FILTER (NOT is_profile) AS visit_rows,
    {TOTAL_SALES} AS total_sales
FROM purged
GROUP BY userid
"""
