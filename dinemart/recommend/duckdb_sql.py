"""DuckDB SQL reference implementations of the recommendation queries, used by the tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    KNOWN_USER_PLACE_PAIRS,
    TIMED_VISITS,
    mean_rating,
    parse_number_in_range,
)

SERVES_FAVOURITE = "list_contains(servedcuisines, favcuisine[1])"
_FAVOURITE_OR_ANY = (
    f"if(len(favcuisine) > 0, {SERVES_FAVOURITE}, len(servedcuisines) > 0)"
)


def _top_rated_sql(
    users: str,
    candidate_predicate: str,
    n: int,
    unvisited: bool = False,
    visits: str = "visit_fact",
    more: str = "",
) -> str:
    return f"""
    SELECT
        userid, placeid, {more} avg_rating,
        row_number() OVER (PARTITION BY userid ORDER BY avg_rating DESC NULLS LAST, placeid)::INTEGER AS rating_rank
    FROM place_dim
    JOIN (SELECT placeid, {mean_rating()} AS avg_rating FROM {visits} GROUP BY placeid) USING (placeid)
    JOIN {users} ON {candidate_predicate}
    {f"ANTI JOIN {visits} USING (userid, placeid)" if unvisited else ""}
    QUALIFY rating_rank <= {n}
    """


def user_recommendations_sql(
    candidate_predicate: str, n: int, unvisited: bool = False
) -> str:
    user_subquery = (
        "(FROM (SELECT 'U1042' AS userid) LEFT JOIN user_dim USING (userid))"
    )
    return f"SELECT * EXCLUDE (userid) FROM ({_top_rated_sql(user_subquery, candidate_predicate, n, unvisited)})"


RECOMMEND_PLACES = user_recommendations_sql(_FAVOURITE_OR_ANY, 3)
RECOMMEND_UNVISITED_PLACES = user_recommendations_sql(
    _FAVOURITE_OR_ANY, 3, unvisited=True
)
RECOMMEND_FOR_UNKNOWN_USER = user_recommendations_sql("len(servedcuisines) > 0", 3)
RECOMMEND_ALL_USERS = _top_rated_sql("user_dim", SERVES_FAVOURITE, 3)
RECOMMEND_UNVISITED_ALL_USERS = _top_rated_sql(
    "user_dim", _FAVOURITE_OR_ANY, 3, unvisited=True
)

RECOMMEND_ANY_FAVOURITE = _top_rated_sql(
    "user_dim",
    "list_has_any(servedcuisines, favcuisine)",
    10,
    unvisited=True,
    more="list_filter(favcuisine, lambda liked: list_contains(servedcuisines, liked))[1] AS cuisine,",
)

RECOMMEND_USABLE_PLACES = _top_rated_sql(
    "user_dim",
    f"""{SERVES_FAVOURITE}
        AND list_has_any(acceptedpayments, userpaymentmethods)
        AND (transport IS DISTINCT FROM 'car'
            OR list_has_any(parkingtype, ['street', 'own lot', 'garage', 'valet']))""",
    3,
)

RECOMMEND_FROM_NEIGHBOURS = f"""
WITH homes AS MATERIALIZED (
    SELECT
        userid,
        radians({parse_number_in_range("latitude", -90, 90)}) AS lat,
        radians({parse_number_in_range("longitude", -180, 180)}) AS lon
    FROM user_dim
    WHERE abs(lat) + abs(lon) > 0
),
nearby AS MATERIALIZED (
    SELECT a.userid, b.userid AS neighbour
    FROM homes a JOIN homes b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE a.userid <> b.userid AND 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
    ))) <= 1
),
went AS {KNOWN_USER_PLACE_PAIRS}
SELECT
    userid, placeid, count(*) AS neighbours,
    row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, placeid)::INTEGER AS place_rank
FROM nearby
JOIN (SELECT userid AS neighbour, placeid FROM went) USING (neighbour)
ANTI JOIN went USING (userid, placeid)
GROUP BY userid, placeid
QUALIFY place_rank <= 3
"""

TRAIN_VISITS = f"(FROM {TIMED_VISITS} WHERE visit_time < '2020-05-04')"
HOLDOUT_VISITS = f"(FROM {TIMED_VISITS} WHERE visit_time >= '2020-05-04')"

RECOMMENDATION_BACKTEST = f"""
SELECT
    favcuisine[1] AS cuisine,
    count(DISTINCT userid) AS users,
    count(DISTINCT userid) FILTER (placeid IS NOT NULL) AS users_served,
    count(placeid) AS recommendations,
    count(hit) AS hits,
    hits / nullif(recommendations, 0) AS hit_rate
FROM user_dim
LEFT JOIN ({_top_rated_sql("user_dim", SERVES_FAVOURITE, 10, unvisited=True, visits=TRAIN_VISITS)}) USING (userid)
LEFT JOIN (SELECT DISTINCT userid, placeid, true AS hit FROM {HOLDOUT_VISITS}) USING (userid, placeid)
WHERE cuisine IS NOT NULL
GROUP BY cuisine
"""
