"""Parsing and exact averaging of numeric strings, such as ratings.

Arbitrary-precision numbers are split into 18-digit parts, which are summed by `position`. Position 0
covers nine digits on each side of the decimal point, so typical values need no other position.
The partial sums can be persisted and re-aggregated, and means are computed from them by long division.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName, as_column

# Plain decimal notation: an optional minus sign, digits, and an optional fractional part.
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"

# The SQL below reads the `text` column. These fragments extract its integer and fractional digits.
_INTEGER_DIGITS_SQL = "btrim(substring_index(text, '.', 1), ' -')"
_FRACTION_DIGITS_SQL = "rtrim(split_part(text, '.', 2))"
_MAX_POSITION_SQL = f"int((length({_INTEGER_DIGITS_SQL}) + 8) div 18)"

_POSITIONS_SQL = f"""
    CASE WHEN octet_length(text) > 9 AND text RLIKE r'{_NUMBER_PATTERN}'
    THEN sequence(-int((length({_FRACTION_DIGITS_SQL}) + 8) div 18), {_MAX_POSITION_SQL}) ELSE array(0) END"""

# Fast path: almost all ratings are a single digit, so skip the regex for those.
_PART_SQL = f"""
    CASE WHEN octet_length(text) = 1 AND ascii(text) >= 48 AND ascii(text) <= 57 THEN (ascii(text) - 48) * 1000000000L
    WHEN text RLIKE r'{_NUMBER_PATTERN}' THEN if(contains(text, '-'), -1, 1) * try_cast(rpad(substring(
        lpad({_INTEGER_DIGITS_SQL}, 18 * {_MAX_POSITION_SQL} + 9, '0') || {_FRACTION_DIGITS_SQL}, 18 * ({_MAX_POSITION_SQL} - position) + 1, 18
    ), 18, '0') AS LONG)
    END"""

_BASE = f"{10**18}BD"

# Expects `parts` (sums in ascending position order) and `numbers` (the count). Makes three passes: propagate
# carries to find the sign, propagate them again to get the digits of the absolute value, then divide.
_LONG_MEAN_SQL = f"""
    aggregate(
        parts, 0L, (carry, part) -> (part.total + carry - pmod(part.total + carry, {_BASE})) div {_BASE},
        last_carry -> if(last_carry < 0, -1, 1) * aggregate(
            transform(parts, part -> if(last_carry < 0, -part.total, part.total)),
            named_struct('carry', 0L, 'digits', CAST(array() AS ARRAY<LONG>)),
            (sum, total) -> named_struct(
                'carry', (total + sum.carry - pmod(total + sum.carry, {_BASE})) div {_BASE},
                'digits', concat(array(bigint(pmod(total + sum.carry, {_BASE}))), sum.digits)),
            sum -> aggregate(
                sum.digits,
                named_struct('rest', sum.carry, 'digits', ''),
                (mean, digits) -> named_struct(
                    'rest', bigint((mean.rest * {_BASE} + digits) % numbers),
                    'digits', mean.digits || lpad(string((mean.rest * {_BASE} + digits) div numbers), 18, '0')),
                mean -> transform(
                    array(substring(mean.digits, 1, 18 * element_at(parts, -1).position + 12) || 'e-3'),
                    cut -> coalesce(double(round(try_cast(cut AS DECIMAL(38, 3)), 2)), double(cut)))[0]))) + 0"""

_MEAN_SQL = f"""
    CASE WHEN numbers = 0 THEN NULL
    WHEN size(parts) = 1 THEN (round(parts[0].total div numbers, -7) div 10000000) / 100
    ELSE {_LONG_MEAN_SQL} END"""


def plain_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as `4`, ` -1` or `3.5`. Other formats (`4,5`, `1e3`, `NaN`) yield null."""
    text = as_column(text)
    # Fast path: almost all ratings are a single digit, so skip the regex and the slow cast for those.
    single_digit = F.when(
        (F.octet_length(text) == 1) & text.between("0", "9"),
        text.try_cast("int").cast("double"),
    )
    return single_digit.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_number_in_range(text: ColumnOrName, low: float, high: float) -> Column:
    """Parse a plain decimal, returning null unless it is between `low` and `high` inclusive."""
    number = plain_number(text)
    return F.when(number.between(low, high), number)


def parse_star_rating(text: ColumnOrName = "restrating") -> Column:
    """Parse a rating from 1 to 5, returning null if it is invalid or out of range."""
    return parse_number_in_range(text, 1, 5)


def compute_exact_sums(
    df: DataFrame, group_cols: Sequence[str], text: str, *extra_aggs: Column
) -> DataFrame:
    """Split the decimals in `text` into parts, then sum (`total`) and count (`numbers`) them by group and `position`.

    Every input row contributes to position 0 of its group, so read the results of `extra_aggs` from that position.
    """
    exploded_df = df.withColumn("text", F.col(text)).withColumn(
        "position", F.explode(F.expr(_POSITIONS_SQL))
    )
    parts_df = exploded_df.withColumn("part", F.expr(_PART_SQL).cast("decimal(38,0)"))
    return parts_df.groupBy(*group_cols, "position").agg(
        F.sum("part").alias("total"), F.count("part").alias("numbers"), *extra_aggs
    )


def compute_exact_means(
    sums_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's count (`numbers`) and `mean` from the output of `compute_exact_sums`.

    The mean is rounded half up to two decimal places, and is null if the group has no valid numbers.
    """
    parts = F.sort_array(F.collect_list(F.struct("position", "total"))).alias("parts")
    aggregated_df = sums_df.groupBy(*group_cols).agg(
        F.max("numbers").alias("numbers"), parts, *extra_aggs
    )
    return aggregated_df.withColumn("mean", F.expr(_MEAN_SQL)).drop("parts")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding half up to the nearest integer."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)
