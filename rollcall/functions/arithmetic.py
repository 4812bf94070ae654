"""Exact arithmetic on counts, with handling for nulls and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def total(count: Column | str) -> Column:
    """Sum counts over a group, returning 0 instead of null for an empty group."""
    return coalesce_zero(F.sum(count))


def floor_mean(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` using integer division, or 0 if ``count`` is 0."""
    return when(count > 0, call_function("div", amount, count)).otherwise(0)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38, 0)`` to avoid overflow when multiplying counts."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")


def fraction_sort_key(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an exact sort key for a fraction where ``numerator <= denominator < 10**14``.

    Doubles lack the precision to distinguish all such fractions once counts exceed 100 million.
    """
    return to_wide_decimal(numerator) * expr("1e24BD") / to_wide_decimal(denominator)
