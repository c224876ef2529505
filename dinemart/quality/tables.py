"""Data quality audits of the stored tables, which hold raw values as delivered."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import (
    with_optimizer_barrier,
    is_null_or_empty,
    clean_profile_text,
)
from dinemart.functions.money import cents, finite_or_null, sum_cents, total_sales
from dinemart.functions.numbers import parse_number_in_range, parse_star_rating
from dinemart.functions.times import real_time
from dinemart.operators.joins import skew_join

RATING_COLUMNS = ("restrating", "foodrating", "servicerating")

# Plausible (min, max) range of each profile measure, in degrees, kilograms and metres.
MEASURE_BOUNDS = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "weight": (20, 400),
    "height": (0.5, 2.5),
}
BIRTH_YEAR_BOUNDS = (1900, 2020)
BUDGETS = ("tight", "moderate", "generous")


def audit_loads(visits: DataFrame) -> DataFrame:
    """Count the rows flagged by each quality check, per fact table load.

    A visit is normally loaded the following night, so a delay of more than one day counts as late.
    """
    delay_days = F.datediff(F.to_date("dw_created_ts"), F.to_date(real_time()))
    checks = {
        "no_user": is_null_or_empty("userid"),
        "no_place": is_null_or_empty("placeid"),
        "bad_time": F.col("delay").isNull(),
        "no_rating": F.col("restrating").isNull(),
        "bad_rating": reduce(
            or_,
            (
                F.col(name).isNotNull() & parse_star_rating(name).isNull()
                for name in RATING_COLUMNS
            ),
        ),
        "no_amount": finite_or_null().isNull(),
        "refunds": finite_or_null() < 0,
        "late_rows": F.col("delay") > 1,
    }
    return (
        visits.withColumn("delay", with_optimizer_barrier(delay_days))
        .groupBy("dw_created_ts")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
            F.max("delay").alias("max_delay_days"),
        )
    )


def find_orphan_keys(
    users: DataFrame, places: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return foreign keys missing from their dimension, with their sales and the likely intended id."""
    return _find_dimension_orphans(visits, users, "user").union(
        _find_dimension_orphans(visits, places, "place")
    )


def parse_profiles(users: DataFrame) -> DataFrame:
    """Parse the profile fields that have validation rules into typed values.

    Invalid values become null and their fields are listed in `bad_fields`. Missing values also
    become null but are not flagged.
    """
    year = clean_profile_text("birth_year")
    smoker = F.lower(clean_profile_text("smoker"))
    budget = F.lower(clean_profile_text("budget"))
    typed_fields = {
        **{
            name: parse_number_in_range(name, low, high)
            for name, (low, high) in MEASURE_BOUNDS.items()
        },
        "birth_year": F.when(
            year.rlike(r"\A[0-9]{4}\z"), parse_number_in_range(year, *BIRTH_YEAR_BOUNDS)
        ).cast("int"),
        "smoker": F.when(smoker.isin("true", "false"), smoker == "true"),
        "budget": F.when(budget.isin(*BUDGETS), budget),
    }
    invalid_fields = [
        F.when(clean_profile_text(name).isNotNull() & typed_fields[name].isNull(), name)
        for name in sorted(typed_fields)
    ]
    return users.select(
        "userid",
        *(expr.alias(name) for name, expr in typed_fields.items()),
        F.array_compact(F.array(*invalid_fields)).alias("bad_fields"),
    )


def _find_dimension_orphans(
    visits: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    key_col = f"{entity}id"
    orphans = (
        visits.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            F.count("*").alias("visits"),
            sum_cents(cents()),
            F.min("dw_created_ts").alias("first_loaded"),
        )
        .join(dimension, key_col, "left_anti")
    )
    id_lookup = dimension.groupBy(_normalize_id(key_col)).agg(
        F.min(key_col).alias("likely_id")
    )
    return skew_join(
        orphans.select("*", _normalize_id(key_col)), id_lookup, ["loose_id"], "left"
    ).select(
        F.lit(entity).alias("kind"),
        F.col(key_col).alias("orphan_id"),
        "visits",
        total_sales(),
        "first_loaded",
        "likely_id",
    )


def _normalize_id(key_col: str) -> Column:
    return F.upper(F.trim(key_col)).alias("loose_id")
