"""DuckDB reference SQL for the network analyses, used to compute expected results in tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import KNOWN_USER_PLACE_PAIRS, TIMED_VISITS


def _jaccard_pairs_sql(owner: str, item: str, min_size: int) -> str:
    return f"""(
        WITH sized AS (
            SELECT *, count(*) OVER (PARTITION BY {owner}) AS size FROM {KNOWN_USER_PLACE_PAIRS} QUALIFY size >= {min_size}
        )
        SELECT
            a.{owner}, b.{owner} AS other_{owner}, count(*) AS shared,
            shared / (a.size + b.size - shared) AS similarity
        FROM sized a JOIN sized b ON a.{item} = b.{item} AND a.{owner} <> b.{owner}
        GROUP BY a.{owner}, b.{owner}, a.size, b.size
    )"""


CO_VISITED_PLACES = f"""
SELECT
    placeid, other_placeid, shared AS shared_diners, similarity,
    row_number() OVER (PARTITION BY placeid ORDER BY similarity DESC, other_placeid)::INTEGER AS similar_rank
FROM {_jaccard_pairs_sql("placeid", "userid", 1)}
WHERE shared >= 2
QUALIFY similar_rank <= 5
"""

SIMILAR_DINERS = f"""
SELECT userid, other_userid, shared AS shared_places, similarity
FROM {_jaccard_pairs_sql("userid", "placeid", 5)}
WHERE userid < other_userid AND similarity >= 0.5
"""


def _page_rank_step_sql(step: int) -> str:
    return f"""scores_{step} AS MATERIALIZED (
        SELECT placeid, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step - 1} WHERE placeid NOT IN (SELECT source FROM edges)
        ) / n) AS score
        FROM nodes LEFT JOIN (
            SELECT target AS placeid, sum(score * share) AS received
            FROM edges JOIN scores_{step - 1} earlier ON source = earlier.placeid
            GROUP BY target
        ) USING (placeid)
    )"""


PLACE_FLOW_RANK = f"""
WITH nodes AS MATERIALIZED (SELECT placeid, count(*) OVER () AS n FROM place_dim),
edges AS MATERIALIZED (
    SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT lag(placeid) OVER (PARTITION BY userid ORDER BY visit_time, placeid) AS source, placeid AS target
        FROM (SELECT DISTINCT userid, visit_time, placeid FROM {TIMED_VISITS} SEMI JOIN place_dim USING (placeid))
        WHERE userid IS NOT NULL
    )
    WHERE source <> target
    GROUP BY source, target
),
scores_0 AS (SELECT placeid, 1 / n AS score FROM nodes),
{", ".join(_page_rank_step_sql(step) for step in range(1, 21))}
SELECT placeid, score, coalesce(sum(weight), 0)::BIGINT AS arrivals
FROM scores_20 LEFT JOIN edges ON target = placeid
GROUP BY ALL
"""

DINING_CIRCLES = f"""
WITH RECURSIVE present AS (
    SELECT DISTINCT userid, placeid, visit_time FROM {TIMED_VISITS} SEMI JOIN user_dim USING (userid)
),
links AS MATERIALIZED (
    SELECT a.userid, b.userid AS companion
    FROM present a JOIN present b USING (placeid, visit_time)
    WHERE a.userid <> b.userid
    GROUP BY ALL
    HAVING count(DISTINCT placeid) >= 2
),
reach(userid, member) AS (
    SELECT userid, userid FROM user_dim
    UNION
    SELECT reach.userid, companion FROM reach JOIN links ON member = links.userid
)
SELECT userid, min(member) AS circle_id, count(*) AS circle_size, coalesce(any_value(linked), 0) AS companions
FROM reach LEFT JOIN (SELECT userid, count(*) AS linked FROM links GROUP BY userid) USING (userid)
GROUP BY userid
"""
