"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from __future__ import annotations

from dinemart.functions.duckdb_sql import (
    PARSED_VISIT_TIME,
    TOTAL_SALES,
    parse_number_in_range,
)
from dinemart.schemas import (
    PLACE_DOCUMENT_SCHEMA,
    USER_DOCUMENT_SCHEMA,
    VISIT_DOCUMENT_SCHEMA,
    VISIT_LIST_FIELD,
)
from dinemart.sources.duckdb_sql import (
    DELIVERED_VISITS,
    VALIDATED_PLACE_LINES,
    VALIDATED_USER_LINES,
    json_objects_sql,
)

QUARANTINE_FEED_LINES = f"""
SELECT feed, line_id, delivered_at, reason, json_line
FROM (SELECT 'place_feed' AS feed, * FROM {VALIDATED_PLACE_LINES} UNION ALL SELECT 'user_feed', * FROM {VALIDATED_USER_LINES})
WHERE reason IS NOT NULL
"""


def _schema_drift_sql(feed: str, declared_fields: list[str]) -> str:
    return f"""(
        WITH fields AS (SELECT delivered_at, f.key, f.value, f.type FROM {json_objects_sql(feed)}, json_each(doc) f),
        elements AS (
            SELECT delivered_at, lists.key, e.value
            FROM (FROM fields WHERE type = 'ARRAY') lists, json_each(lists.value) e
            WHERE e.type = 'OBJECT'
        )
        SELECT
            '{feed}' AS feed,
            field,
            CASE
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type)
            END AS json_type,
            count(*) AS occurrences,
            min(delivered_at) AS first_seen,
            max(delivered_at) AS last_seen,
            list_contains({declared_fields}, field) AS declared
        FROM (
            SELECT delivered_at, key AS field, type FROM fields
            UNION ALL
            SELECT delivered_at, elements.key || '.' || f.key, f.type FROM elements, json_each(elements.value) f
        )
        GROUP BY ALL
    )"""


FEED_SCHEMA_DRIFT = f"""
SELECT * FROM {_schema_drift_sql("place_feed", [*PLACE_DOCUMENT_SCHEMA.names, "openHours.hours", "openHours.days"])}
UNION ALL
SELECT * FROM {_schema_drift_sql("user_feed", [*USER_DOCUMENT_SCHEMA.names, *(f"{VISIT_LIST_FIELD}.{name}" for name in VISIT_DOCUMENT_SCHEMA.names)])}
"""


def _invalid_rating_sql(rating_col: str) -> str:
    return f"({rating_col} IS NOT NULL AND {parse_number_in_range(rating_col, 1, 5)} IS NULL)"


VALIDATE_VISITS = f"""
SELECT
    dw_created_ts,
    count(*) AS row_count,
    count(*) FILTER (userid IS NULL OR userid = '') AS no_user,
    count(*) FILTER (placeid IS NULL OR placeid = '') AS no_place,
    count(*) FILTER (delay IS NULL) AS bad_time,
    count(*) FILTER (restrating IS NULL) AS no_rating,
    count(*) FILTER (
        {_invalid_rating_sql("restrating")} OR {_invalid_rating_sql("foodrating")} OR {_invalid_rating_sql("servicerating")}
    ) AS bad_rating,
    count(*) FILTER (salesamount IS NULL OR NOT isfinite(salesamount)) AS no_amount,
    count(*) FILTER (isfinite(salesamount) AND salesamount < 0) AS refunds,
    count(*) FILTER (delay > 1) AS late_rows,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, dw_created_ts::DATE - ({PARSED_VISIT_TIME})::DATE AS delay FROM visit_fact)
GROUP BY dw_created_ts
"""


def _orphan_keys_sql(entity: str) -> str:
    return f"""
    SELECT *, (
        SELECT min({entity}id) FROM {entity}_dim WHERE upper(trim({entity}id, ' ')) = upper(trim(orphan_id, ' '))
    ) AS likely_id
    FROM (
        SELECT
            '{entity}' AS kind, {entity}id AS orphan_id, count(*) AS visits, {TOTAL_SALES} AS total_sales,
            min(dw_created_ts) AS first_loaded
        FROM visit_fact ANTI JOIN {entity}_dim USING ({entity}id)
        WHERE {entity}id IS NOT NULL
        GROUP BY ALL
    )
    """


ORPHAN_VISIT_KEYS = f"{_orphan_keys_sql('user')} UNION ALL {_orphan_keys_sql('place')}"

_TYPED_FIELD_EXPRS = {
    "latitude": parse_number_in_range("latitude", -90, 90),
    "longitude": parse_number_in_range("longitude", -180, 180),
    "weight": parse_number_in_range("weight", 20, 400),
    "height": parse_number_in_range("height", 0.5, 2.5),
    "birth_year": f"if(length(trim(birth_year, ' ')) = 4, {parse_number_in_range('birth_year', 1900, 2020)}, NULL)::INTEGER",
    "smoker": "CASE lower(trim(smoker, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "budget": "if(lower(trim(budget, ' ')) IN ('tight', 'moderate', 'generous'), lower(trim(budget, ' ')), NULL)",
}
_INVALID_FIELD_EXPRS = [
    f"if(trim({name}, ' ') NOT IN ('', '?') AND ({expr}) IS NULL, '{name}', NULL)"
    for name, expr in _TYPED_FIELD_EXPRS.items()
]

TYPE_USER_PROFILES = f"""
SELECT
    userid,
    {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_FIELD_EXPRS.items())},
    list_sort(list_distinct([{", ".join(_INVALID_FIELD_EXPRS)}])) AS bad_fields
FROM user_dim
"""

REPEATED_LOADS = """
WITH traced AS (
    SELECT dw_created_ts, min(dw_created_ts) OVER visit AS origin, row_number() OVER visit AS copy
    FROM visit_fact
    WHERE userid IS NOT NULL AND placeid IS NOT NULL AND visitdate IS NOT NULL
    WINDOW visit AS (PARTITION BY userid, placeid, visitdate, visitdt ORDER BY dw_created_ts)
),
most_repeated AS (
    SELECT dw_created_ts, origin AS repeated_load, count(*) AS repeats
    FROM traced
    WHERE origin < dw_created_ts
    GROUP BY dw_created_ts, origin
    QUALIFY row_number() OVER (PARTITION BY dw_created_ts ORDER BY repeats DESC, origin DESC) = 1
)
SELECT
    dw_created_ts, count(*) AS row_count, count(*) FILTER (copy = 1) AS new_visits, repeated_load,
    coalesce(repeats, 0) AS repeated_rows, repeated_rows / row_count AS repeated_share
FROM traced LEFT JOIN most_repeated USING (dw_created_ts)
GROUP BY dw_created_ts, repeated_load, repeats
"""

RECONCILE_DELIVERIES = f"""
WITH user_feed AS (FROM user_archive UNION ALL FROM main.user_feed),
sent AS (SELECT * EXCLUDE (line_id, position) FROM {DELIVERED_VISITS}),
missing AS (FROM sent EXCEPT ALL FROM visit_fact),
surplus AS (FROM visit_fact EXCEPT ALL FROM sent)
SELECT
    delivered_at,
    (SELECT count(*) FROM sent WHERE dw_created_ts = delivered_at) AS delivered_visits,
    (SELECT count(*) FROM visit_fact WHERE dw_created_ts = delivered_at) AS stored_visits,
    (SELECT count(*) FROM missing WHERE dw_created_ts = delivered_at) AS missing_visits,
    (SELECT count(*) FROM surplus WHERE dw_created_ts = delivered_at) AS surplus_visits
FROM (SELECT DISTINCT delivered_at FROM user_feed)
"""
