"""DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    AMOUNT,
    DATED_VISITS,
    PARSED_VISIT_TIME,
    PLACE_CUISINES,
    TIMED_VISITS,
    TOTAL_SALES,
    divide_half_up,
    mean_rating,
    parse_number,
)
from dinemart.sources.duckdb_sql import LOADED_VISITS, PLACE_LINES

CUISINE_SALES_RANKING = f"""
SELECT
    cuisine, placeid, count(*) AS visits, {TOTAL_SALES} AS total_sales,
    row_number() OVER (PARTITION BY cuisine ORDER BY sum({AMOUNT}) DESC NULLS LAST, placeid)::INTEGER AS sales_rank,
    dense_rank() OVER (PARTITION BY cuisine ORDER BY sum({AMOUNT}) DESC NULLS LAST)::INTEGER AS shared_rank,
    CASE WHEN sum(sum({AMOUNT})) OVER whole > 0 THEN total_sales / sum(sum({AMOUNT})) OVER whole END AS sales_share
FROM visit_fact JOIN {PLACE_CUISINES} USING (placeid)
WHERE visitdt BETWEEN '2020-05-09' AND '2020-05-10'
GROUP BY cuisine, placeid
WINDOW whole AS (PARTITION BY cuisine)
"""


def _cuisine_ranks_sql(condition: str) -> str:
    return f"""
    SELECT cuisine, placeid, total_sales, sales_rank
    FROM (SELECT DISTINCT cuisine FROM {PLACE_CUISINES})
    LEFT JOIN (FROM ({CUISINE_SALES_RANKING}) WHERE {condition}) USING (cuisine)
    """


TOP_PLACES_BY_SALES = _cuisine_ranks_sql("sales_rank <= 3")
NTH_PLACE_BY_SALES = _cuisine_ranks_sql("sales_rank = 3")


def period_sales_ranks_sql(period_col: str, period_expr: str) -> str:
    """Build a subquery ranking places by sales per cuisine and `period_col`, computed by `period_expr`."""
    return f"""(
        SELECT
            {period_col}, cuisine, placeid, {TOTAL_SALES} AS total_sales,
            row_number() OVER (
                PARTITION BY {period_col}, cuisine ORDER BY sum({AMOUNT}) DESC NULLS LAST, placeid
            )::INTEGER AS sales_rank
        FROM (SELECT placeid, salesamount, {period_expr} AS {period_col} FROM {DATED_VISITS}) JOIN {PLACE_CUISINES} USING (placeid)
        GROUP BY {period_col}, cuisine, placeid
    )"""


ROLLING_TOP_PLACES = f"""
SELECT * FROM {period_sales_ranks_sql("period_end", "visit_day + unnest(range(7))::INTEGER")} WHERE sales_rank <= 3
"""

WEEKLY_RANK_MOVERS = f"""
WITH ranks AS {period_sales_ranks_sql("week_start", "date_trunc('week', visit_day)::DATE")}
SELECT now.*, earlier.sales_rank AS previous_rank, earlier.sales_rank - now.sales_rank AS rank_gain
FROM ranks now
LEFT JOIN ranks earlier
    ON earlier.week_start = now.week_start - 7 AND earlier.cuisine = now.cuisine AND earlier.placeid = now.placeid
WHERE now.sales_rank <= 10
"""


def visit_gaps_sql(visits_sql: str, partition_by: str) -> str:
    """Build a subquery of visits with a non-null `userid`, adding the `gap` in seconds since the previous visit."""
    return f"""(
        SELECT *, date_diff(
            'second', lag(visit_time) OVER (PARTITION BY {partition_by} ORDER BY visit_time), visit_time
        ) AS gap
        FROM {visits_sql}
        WHERE userid IS NOT NULL
    )"""


SINGLE_DAY_GAPS = visit_gaps_sql(
    f"(FROM {TIMED_VISITS} WHERE visitdt = '2020-05-10')", "userid"
)
INTRADAY_GAPS = visit_gaps_sql(TIMED_VISITS, "userid, visit_time::DATE")
MEAN_GAP = (
    f"coalesce({divide_half_up('sum(gap) * 100', 'count(gap) * 3600')} / 100, -9994)"
)

MEAN_VISIT_GAP_HOURS = f"""
SELECT userid, coalesce({divide_half_up("sum(hundredths)", "count(hundredths)")} / 100, -9994) AS avg_hours
FROM (SELECT userid, {divide_half_up("gap * 100", "3600")} AS hundredths FROM {SINGLE_DAY_GAPS})
GROUP BY userid
"""

DAILY_VISIT_GAPS = f"""
SELECT userid, visit_time::DATE AS visit_day, count(*) AS visits, {MEAN_GAP} AS avg_hours
FROM {INTRADAY_GAPS}
GROUP BY ALL
"""

_VISIT_TIMES_TO_DATE = f"(SELECT DISTINCT userid, visit_time FROM {TIMED_VISITS} WHERE visit_time::DATE <= '2020-05-10')"

VISIT_GAPS_ACROSS_DAYS = f"""
SELECT
    userid,
    count(gap) AS gaps,
    coalesce(avg(gap / 3600), -9994) AS avg_hours,
    coalesce(median(gap / 3600), -9994) AS median_hours,
    coalesce(max(gap / 3600), -9994) AS max_hours
FROM {visit_gaps_sql(_VISIT_TIMES_TO_DATE, "userid")}
GROUP BY userid
HAVING max(visit_time)::DATE = '2020-05-10'
"""

DINING_OUTINGS = f"""
SELECT
    userid, outing, min(visit_time) AS started_at, max(visit_time) AS ended_at,
    count(*) AS visits, count(DISTINCT placeid) AS places, {TOTAL_SALES} AS total_sales
FROM (
    SELECT *, sum(if(gap <= 10800, 0, 1)) OVER (PARTITION BY userid ORDER BY visit_time)::INTEGER AS outing
    FROM {visit_gaps_sql(TIMED_VISITS, "userid")}
)
GROUP BY ALL
"""


def _segment_label_sql(col_name: str) -> str:
    return f"coalesce(nullif(nullif(lower(trim({col_name}, ' ')), ''), '?'), 'unknown') AS {col_name}"


SALES_BY_DINER_SEGMENT = f"""
SELECT budget, transport, activity, count(*) AS visits, count(DISTINCT userid) AS diners, {TOTAL_SALES} AS total_sales
FROM (
    SELECT userid, salesamount, {_segment_label_sql("budget")}, {_segment_label_sql("transport")}, {_segment_label_sql("activity")}
    FROM visit_fact LEFT JOIN user_dim USING (userid)
)
GROUP BY CUBE (budget, transport, activity)
HAVING count(*) > 0
"""

WEEKLY_COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT userid, date_trunc('week', visit_time)::DATE AS monday FROM {TIMED_VISITS} WHERE userid IS NOT NULL
),
cohorts AS (SELECT userid, min(monday) AS cohort_week FROM weeks GROUP BY userid),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT
    cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT userid) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (userid) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
"""


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


DINER_VALUE_SCORES = f"""
SELECT
    userid, recency_days, visits, total::DOUBLE AS total_sales, {_quintile_score_sql("recency_days DESC")} AS recency_score,
    {_quintile_score_sql("visits")} AS frequency_score, {_quintile_score_sql("total")} AS spend_score
FROM (
    SELECT
        userid, (DATE '2020-05-18' - max(visit_time)::DATE)::INTEGER AS recency_days, count(*) AS visits,
        coalesce(sum({AMOUNT}), 0) AS total
    FROM {TIMED_VISITS} SEMI JOIN user_dim USING (userid)
    WHERE visit_time < '2020-05-18'
    GROUP BY userid
)
"""

FAVOURITE_CUISINE_LOYALTY = f"""
WITH totals AS (
    SELECT userid, count(*) AS visits, count(*) FILTER (list_contains(servedcuisines, favcuisine[1])) AS loyal
    FROM visit_fact JOIN place_dim USING (placeid) JOIN user_dim USING (userid)
    GROUP BY userid
),
tops AS (
    SELECT userid, cuisine, count(*) AS top_visits
    FROM visit_fact JOIN {PLACE_CUISINES} USING (placeid)
    GROUP BY userid, cuisine
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, cuisine) = 1
)
SELECT
    userid, favcuisine[1] AS favourite, coalesce(visits, 0) AS visits, coalesce(loyal, 0) AS favourite_visits,
    cuisine AS top_cuisine, coalesce(top_visits, 0) AS top_cuisine_visits
FROM user_dim LEFT JOIN totals USING (userid) LEFT JOIN tops USING (userid)
"""

PLACE_RATING_SCORECARD = f"""
SELECT
    placeid, count(days) AS visits, count(DISTINCT userid) AS diners,
    count(DISTINCT userid) FILTER (days >= 2) AS returning_diners, count({parse_number("restrating")}) AS rated_visits,
    {mean_rating()} AS avg_rating,
    {mean_rating("foodrating")} AS avg_food,
    {mean_rating("servicerating")} AS avg_service
FROM place_dim
LEFT JOIN (
    SELECT *, count(DISTINCT visitdt) OVER (PARTITION BY placeid, userid) AS days FROM visit_fact
) USING (placeid)
GROUP BY placeid
"""

VISITS_OUTSIDE_OPENING_HOURS = f"""
WITH entries AS (
    SELECT
        placeid,
        try_cast(entry.hours[1:2] AS INTEGER) * 60 + try_cast(entry.hours[4:5] AS INTEGER) AS opens,
        try_cast(entry.hours[7:8] AS INTEGER) * 60 + try_cast(entry.hours[10:11] AS INTEGER) AS closes,
        list_position(
            ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], unnest(string_split(entry.days, ';'))
        ) AS nth_day
    FROM (SELECT placeid, unnest(openhours) AS entry FROM place_dim)
    WHERE regexp_full_match(entry.hours, '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]')
),
open_at AS (
    SELECT DISTINCT
        placeid,
        ((nth_day - 1) * 1440 + unnest(range(opens, if(closes > opens, closes, closes + 1440)))) % 10080 AS tick
    FROM entries
    WHERE nth_day IS NOT NULL
),
counts AS (
    SELECT v.placeid, count(*) AS visits, count(*) - count(tick) AS outside
    FROM {TIMED_VISITS} v
    LEFT JOIN open_at
        ON v.placeid = open_at.placeid AND tick = date_diff('minute', date_trunc('week', visit_time), visit_time)
    GROUP BY v.placeid
)
SELECT placeid, count(*)::INTEGER AS open_minutes, coalesce(visits, 0) AS visits, coalesce(outside, 0) AS outside_visits
FROM open_at LEFT JOIN counts USING (placeid)
GROUP BY ALL
"""

CUISINE_SUPPLY_AND_DEMAND = """
SELECT
    lower(nfc_normalize(trim(spelling, ' '))) AS cuisine,
    count(DISTINCT placeid) AS places,
    count(DISTINCT userid) AS fans,
    count(*) FILTER (choice = 1) AS first_choice_fans,
    count(DISTINCT spelling) AS spellings,
    fans / nullif(places, 0) AS fans_per_place
FROM (
    SELECT placeid, unnest(servedcuisines) AS spelling FROM place_dim
    UNION ALL BY NAME
    SELECT userid, unnest(favcuisine) AS spelling, generate_subscripts(favcuisine, 1) AS choice FROM user_dim
)
WHERE cuisine <> ''
GROUP BY cuisine
"""

CUISINE_ASSOCIATION_RULES = """
WITH RECURSIVE likes AS (SELECT userid, unnest(list_distinct(favcuisine)) AS cuisine FROM user_dim),
baskets AS (SELECT count(DISTINCT userid) AS n FROM likes),
holders(userid, items) AS (
    SELECT DISTINCT userid, []::VARCHAR[] FROM likes
    UNION ALL
    SELECT userid, list_append(items, cuisine) AS grown
    FROM holders JOIN likes USING (userid)
    WHERE len(items) = 0 OR cuisine > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(3, n / 200) FROM baskets)
),
frequent AS (SELECT items, count(*) AS users FROM holders GROUP BY items),
splits AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, users
    FROM (SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
)
SELECT
    antecedent, consequent, splits.users, splits.users / given.users AS confidence,
    confidence / (alone.users / (SELECT n FROM baskets)) AS lift
FROM splits JOIN frequent given ON given.items = antecedent JOIN frequent alone ON alone.items = [consequent]
WHERE confidence >= 0.25
"""

CUISINE_SALES_AS_SERVED = f"""
WITH visits AS MATERIALIZED (
    SELECT row_number() OVER () AS id, placeid, salesamount, {PARSED_VISIT_TIME} AS visit_time
    FROM {LOADED_VISITS}
    WHERE visit_time IS NOT NULL
),
served AS (
    SELECT visit_time, salesamount, if(line_id IS NULL, stored.servedcuisines, line.servedcuisines) AS cuisines
    FROM visits
    LEFT JOIN place_dim stored ON stored.placeid = visits.placeid
    LEFT JOIN {PLACE_LINES} line ON line.placeid = visits.placeid AND line.dw_created_ts <= visit_time
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line.dw_created_ts DESC, line_id DESC) = 1
)
SELECT cuisine, visit_time::DATE AS visit_day, count(*) AS visits, {TOTAL_SALES} AS total_sales
FROM (SELECT *, unnest(list_distinct(cuisines)) AS cuisine FROM served)
GROUP BY ALL
"""

BUSIEST_PLACES = """
SELECT placeid, count(*) AS visits, sum(count(*)) OVER ()::BIGINT AS all_visits
FROM visit_fact
WHERE placeid IS NOT NULL
GROUP BY placeid
QUALIFY visits * 5000 >= all_visits
"""

EXACT_DISTINCT_DINERS = f"""
SELECT cuisine, coalesce(monday, 'all') AS period, count(DISTINCT userid) AS diners
FROM (SELECT *, date_trunc('week', visit_day)::DATE::VARCHAR AS monday FROM {DATED_VISITS})
JOIN {PLACE_CUISINES} USING (placeid)
WHERE userid IS NOT NULL
GROUP BY cuisine, ROLLUP (monday)
"""

SORTED_BILLS = f"""
SELECT cuisine, list(salesamount ORDER BY salesamount) AS bills
FROM visit_fact JOIN {PLACE_CUISINES} USING (placeid)
WHERE isfinite(salesamount)
GROUP BY cuisine
"""

UNUSUAL_SALES_DAYS = f"""
WITH days AS (
    SELECT placeid, visit_day, count(*) AS visits, (sum({AMOUNT}) * 100)::DOUBLE AS cents
    FROM {DATED_VISITS}
    WHERE placeid IS NOT NULL AND isfinite(salesamount)
    GROUP BY ALL
),
levels AS (SELECT placeid, median(cents) AS usual FROM days GROUP BY ALL HAVING count(*) >= 14),
spreads AS (SELECT placeid, median(abs(cents - usual)) AS spread FROM days JOIN levels USING (placeid) GROUP BY ALL)
SELECT
    placeid, visit_day, visits, cents / 100 AS total_sales, usual / 100 AS usual_sales,
    spread / 100 AS usual_deviation, (cents - usual) / spread AS score
FROM days JOIN levels USING (placeid) JOIN spreads USING (placeid)
WHERE spread > 0 AND abs(cents - usual) > 5 * spread
"""
