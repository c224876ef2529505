"""DuckDB SQL subqueries that parse, validate and load the two feeds."""

from __future__ import annotations

from dinemart.schemas import PROFILE_FIELDS


def _is_array_sql(field: str) -> str:
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ('ARRAY', 'NULL')"


def _elements_match_types_sql(path: str, types: str) -> str:
    return f"len(list_filter(json_type(doc, '$.{path}'), lambda t: t NOT IN ({types}, 'NULL'))) = 0"


def _string_arrays_sql(*fields: str) -> str:
    return ", ".join(
        f"""from_json(doc -> '$.{field}', '["VARCHAR"]') AS {field.lower()}"""
        for field in fields
    )


def json_objects_sql(feed: str) -> str:
    """Build a subquery that selects every line of a feed, with `doc` set for lines that are JSON objects."""
    return f"""(
        SELECT *, CASE WHEN json_valid(json_line) THEN
            CASE WHEN json_type(json_line) = 'OBJECT' THEN json_line::JSON END
        END AS doc
        FROM {feed}
    )"""


def _validate_lines_sql(feed: str, key: str, type_checks: list[str]) -> str:
    return rf"""(
        SELECT *, CASE
            WHEN regexp_full_match(json_line, '\s*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_object'
            WHEN NOT ({" AND ".join(type_checks)}) THEN 'wrong_type'
            WHEN coalesce(doc ->> '$.{key}', '') = '' THEN 'missing_key'
        END AS reason
        FROM {json_objects_sql(feed)}
    )"""


VALIDATED_PLACE_LINES = _validate_lines_sql(
    "place_feed",
    "placeId",
    [
        *map(
            _is_array_sql,
            ("servedCuisines", "acceptedPayments", "openHours", "parkingType"),
        ),
        _elements_match_types_sql("openHours[*]", "'OBJECT'"),
    ],
)

VALIDATED_USER_LINES = _validate_lines_sql(
    "user_feed",
    "userID",
    [
        *map(
            _is_array_sql,
            ("userPaymentMethods", "favCuisine", "placeInteractionDetails"),
        ),
        _elements_match_types_sql("placeInteractionDetails[*]", "'OBJECT'"),
        _elements_match_types_sql(
            "placeInteractionDetails[*].salesAmount", "'BIGINT', 'UBIGINT', 'DOUBLE'"
        ),
    ],
)

PLACE_LINES = f"""(
    SELECT
        line_id,
        doc ->> '$.placeId' AS placeid,
        {_string_arrays_sql("servedCuisines", "acceptedPayments")},
        from_json(doc -> '$.openHours', '[{{"hours": "VARCHAR", "days": "VARCHAR"}}]') AS openhours,
        {_string_arrays_sql("parkingType")},
        delivered_at AS dw_created_ts
    FROM {VALIDATED_PLACE_LINES}
    WHERE reason IS NULL
)"""

USER_LINES = f"""(
    SELECT
        line_id,
        doc ->> '$.userID' AS userid,
        {", ".join(f"doc ->> '$.{field}' AS {field}" for field in PROFILE_FIELDS)},
        {_string_arrays_sql("userPaymentMethods", "favCuisine")},
        delivered_at AS dw_created_ts
    FROM {VALIDATED_USER_LINES}
    WHERE reason IS NULL
)"""

DELIVERED_VISITS = f"""(
    SELECT
        line_id,
        position::INTEGER AS position,
        userid,
        visit ->> '$.placeID' AS placeid,
        visit ->> '$.restRating' AS restrating,
        visit ->> '$.foodRating' AS foodrating,
        visit ->> '$.serviceRating' AS servicerating,
        try_cast(visit ->> '$.salesAmount' AS FLOAT) AS salesamount,
        visit ->> '$.visitDate' AS visitdate,
        delivered_at AS dw_created_ts,
        nullif(left(visitdate, 10), '') AS visitdt
    FROM (
        SELECT line_id, delivered_at, userid, unnest(visits) AS visit, generate_subscripts(visits, 1) AS position
        FROM (
            SELECT *, doc ->> '$.userID' AS userid, json_extract(doc, '$.placeInteractionDetails[*]') AS visits
            FROM {VALIDATED_USER_LINES}
            WHERE reason IS NULL
        )
    )
)"""


def latest_records_sql(lines: str, key: str) -> str:
    """Build a subquery that selects the latest record for each key as its dimension row."""
    return f"""(
        SELECT * EXCLUDE (line_id) FROM {lines}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY dw_created_ts DESC, line_id DESC) = 1
    )"""


def _upsert_sql(table: str, lines: str, key: str) -> str:
    return f"(SELECT * FROM main.{table} ANTI JOIN {lines} USING ({key}) UNION ALL BY NAME FROM {latest_records_sql(lines, key)})"


LOADED_PLACES = _upsert_sql("place_dim", PLACE_LINES, "placeid")
LOADED_USERS = _upsert_sql("user_dim", USER_LINES, "userid")
LOADED_VISITS = f"(FROM main.visit_fact UNION ALL BY NAME SELECT * EXCLUDE (line_id, position) FROM {DELIVERED_VISITS})"
