"""DuckDB SQL fragments for parsing raw values.

Each package has a `duckdb_sql` module with reference implementations of its queries, written for
clarity rather than scale. The tests compare the Spark results against these queries.
"""

from __future__ import annotations

AMOUNT = "CASE WHEN isfinite(salesamount) THEN salesamount::DOUBLE::DECIMAL(38, 2) END"
TOTAL_SALES = f"sum({AMOUNT})::DOUBLE"


def parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *-?[0-9]+(\.[0-9]+)? *') THEN trim({text})::{sql_type} END"


def parse_number_in_range(text: str, low: float, high: float) -> str:
    return f"CASE WHEN {parse_number(text)} BETWEEN {low} AND {high} THEN {parse_number(text)} END"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + ({divisor})) // nullif(2 * ({divisor}), 0)))"


def mean_rating(text: str = "restrating") -> str:
    number = parse_number(text, "DECIMAL(38, 8)")
    return f"{divide_half_up(f'(sum({number}) * 100000000)::HUGEINT', f'count({number}) * 1000000')} / 100"


PARSED_VISIT_DATE = """CASE WHEN regexp_full_match(visitdt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND visitdt >= '0001'
    THEN try_cast(visitdt AS DATE) END"""

PARSED_VISIT_TIME = """CASE
    WHEN regexp_full_match(visitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND visitdate >= '0001'
    THEN try_cast(visitdate AS TIMESTAMP) END"""

PLACE_CUISINES = (
    "(SELECT placeid, unnest(list_distinct(servedcuisines)) AS cuisine FROM place_dim)"
)
TIMED_VISITS = f"(SELECT *, {PARSED_VISIT_TIME} AS visit_time FROM visit_fact WHERE visit_time IS NOT NULL)"
DATED_VISITS = f"(SELECT *, {PARSED_VISIT_DATE} AS visit_day FROM visit_fact WHERE visit_day IS NOT NULL)"
KNOWN_USER_PLACE_PAIRS = """(
    SELECT DISTINCT userid, placeid
    FROM visit_fact SEMI JOIN user_dim USING (userid) SEMI JOIN place_dim USING (placeid)
)"""
