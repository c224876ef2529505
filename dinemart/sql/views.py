"""Temporary views over the star schema, and helpers to load and run SQL statements against them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from importlib.resources import files

from pyspark.sql import DataFrame

from dinemart.functions.money import CENTS_TYPE, HIGH_UNIT, cents
from dinemart.functions.numbers import plain_number
from dinemart.functions.times import clock_seconds, real_time
from dinemart.plans.common import explode_served_cuisines
from dinemart.recommend.ratings import place_ratings
from dinemart.schemas import PLACE_DIM, TABLE_SCHEMAS, USER_DIM, VISIT_FACT
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse

StarSchema = Tables | Warehouse

# SQL equivalents of `sum_cents` and `total_sales`. Usage: `in_currency(carried_cents(sum(high), sum(low)))`.
_CARRY = f"(low + {HIGH_UNIT // 2} - pmod(low + {HIGH_UNIT // 2}, {HIGH_UNIT}))"
_FUNCTIONS = {
    "carried_cents": f"""(high BIGINT, low DECIMAL(38, 0)) RETURNS {CENTS_TYPE} RETURN
        CASE WHEN abs(low) >= {HIGH_UNIT // 2}
        THEN named_struct('high', high + {_CARRY} div {HIGH_UNIT}, 'low', low - {_CARRY})
        ELSE named_struct('high', high, 'low', low) END""",
    "in_currency": f"(cents {CENTS_TYPE}) RETURNS DOUBLE RETURN (cents.high * {HIGH_UNIT}D + double(cents.low)) / 100",
}


def typed_visits(visits: DataFrame) -> DataFrame:
    """Add typed amount, rating and time columns to the visits, using the library's parsing rules."""
    visit_time = real_time()
    parsed_cols = {
        "cents": cents(),
        "rating": plain_number("restrating"),
        "visit_time": visit_time,
    }
    return visits.withColumns(
        {**parsed_cols, "visit_second": clock_seconds(visit_time)}
    )


VIEWS: dict[str, Callable[[StarSchema], DataFrame]] = {
    PLACE_DIM: lambda tables: tables.places,
    USER_DIM: lambda tables: tables.users,
    VISIT_FACT: lambda tables: tables.visits,
    "place_cuisines": lambda tables: explode_served_cuisines(tables.places),
    "typed_visits": lambda tables: typed_visits(tables.visits),
    "place_ratings": lambda tables: place_ratings(tables.visits),
}


def register_views(tables: StarSchema, view_names: Iterable[str] = VIEWS) -> None:
    """Register `place_dim`, `user_dim`, `visit_fact` and three helper views as temporary views.

    `place_cuisines` has one row per place and cuisine. `typed_visits` is the fact table with parsed
    columns added. `place_ratings` has the mean rating of every visited place. Also registers the SQL functions
    `carried_cents` and `in_currency`, which combine the sums of the two `cents` fields into an exact total.
    """
    for name in view_names:
        VIEWS[name](tables).createOrReplaceTempView(name)
    for name, definition in _FUNCTIONS.items():
        if not tables.spark.catalog.functionExists(name):
            tables.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")


def statement(name: str) -> str:
    """Load a bundled SQL statement by name."""
    return (
        files(__package__)
        .joinpath("statements", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def run_sql(
    tables: StarSchema,
    text: str,
    parameters: Mapping[str, object] | None = None,
    **view_overrides: DataFrame,
) -> DataFrame:
    """Run a SQL statement against the views. Each `:name` parameter is bound as a value, never interpolated.

    `view_overrides` replace the views of the same name for this statement only. Helper views are
    built only if their name appears in the statement or its parameters.
    """
    search_text = f"{text} {parameters}".lower()
    register_views(
        tables,
        [
            name
            for name in VIEWS.keys() - view_overrides
            if name in TABLE_SCHEMAS or name in search_text
        ],
    )
    for name in view_overrides:
        text = re.sub(rf"\b{name}\b", f"{{{name}}}", text)
    return tables.spark.sql(text, args=dict(parameters or {}), **view_overrides)
