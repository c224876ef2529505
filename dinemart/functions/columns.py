"""General-purpose helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_optimizer_barrier(value: ColumnOrName) -> Column:
    """Return the same value behind an optimizer barrier that prevents expression inlining.

    Spark otherwise inlines a column's expression into every filter that references it, so a JSON
    line would be parsed once per filter. Use this at the top level of a `select`.
    """
    return F.explode(F.array(value))


def or_zero(name: str) -> Column:
    """Fill nulls in the named count column with 0, typically after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the text is null or an empty string."""
    return F.coalesce(text, F.lit("")) == ""


def clean_profile_text(text: ColumnOrName) -> Column:
    """Trim a profile field and convert missing-value placeholders (empty string or `?`) to null."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin("", "?"), trimmed)


def distinct_entries(entries: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, in order of first occurrence."""
    return F.array_except(entries, F.array(F.lit(None).cast("string")))


def favourite(cuisines: ColumnOrName = "favcuisine") -> Column:
    """Return a user's first preferred cuisine, or null if the array is null or empty."""
    return F.get(cuisines, 0)
