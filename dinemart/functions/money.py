"""Exact monetary arithmetic in integer cents. Amounts are stored as floats, whose sums depend on row order.

The largest floats exceed the maximum decimal precision, so cents are a struct representing
`high * HIGH_UNIT + low`. For any realistic amount `high` is 0. For a missing amount, both fields
are null. Sums sort in numeric order, with missing amounts lowest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName, as_column

CENTS_TYPE = "struct<high: bigint, low: decimal(38,0)>"
HIGH_UNIT = 2**100

_LOW_TYPE = "decimal(38,0)"
_LONG_SAFE_LIMIT = 1e18
_LOW_SPLIT_UNIT = 2**50


def finite_or_null(amount: ColumnOrName = "salesamount") -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    amount = as_column(amount)
    return F.when(F.abs(amount) < float("inf"), amount)


def cents(amount: ColumnOrName = "salesamount") -> Column:
    """Convert a float amount to integer cents, rounding half away from zero. Non-finite amounts yield null fields.

    A float times 100 is exact as a double, and stays exact when split by powers of two. This avoids
    casting a float to a decimal, which is slow and keeps only 17 digits.
    """
    scaled = finite_or_null(amount).cast("double") * 100
    rounded = (scaled + F.signum(scaled) * 0.5).cast("long").cast(_LOW_TYPE)
    upper_bits = (
        (scaled % float(HIGH_UNIT) / _LOW_SPLIT_UNIT).cast("long").cast(_LOW_TYPE)
    )
    recombined = upper_bits * _LOW_SPLIT_UNIT + (scaled % _LOW_SPLIT_UNIT).cast("long")
    low = F.when(F.abs(scaled) < _LONG_SAFE_LIMIT, rounded).otherwise(recombined)
    return F.struct(
        (scaled / float(HIGH_UNIT)).cast("long").alias("high"), low.alias("low")
    )


def sum_cents(value: ColumnOrName = "cents") -> Column:
    """Return an aggregate expression that sums amounts or subtotals in cents, aliased as `cents`.

    Missing amounts are ignored. Summing on the order of 100 million amounts above 1e28 overflows and fails the job.
    """
    high, low = (F.sum(as_column(value)[field]) for field in ("high", "low"))
    unit = F.lit(Decimal(HIGH_UNIT))
    half_unit = F.lit(Decimal(HIGH_UNIT // 2))
    carry = F.when(
        F.abs(low) >= half_unit, low + half_unit - F.pmod(low + half_unit, unit)
    )
    high_with_carry = F.coalesce(high + F.call_function("div", carry, unit), high)
    return F.struct(
        high_with_carry.alias("high"), F.coalesce(low - carry, low).alias("low")
    ).alias("cents")


def cents_as_double(value: ColumnOrName = "cents") -> Column:
    """Convert a cents struct to a double (exact below 2**53), or null if the amount is missing."""
    value = as_column(value)
    return value["high"] * float(HIGH_UNIT) + value["low"].cast("double")


def total_sales(value: ColumnOrName = "cents") -> Column:
    """Convert a sum of cents to currency units, aliased as `total_sales`."""
    return (cents_as_double(value) / 100).alias("total_sales")
