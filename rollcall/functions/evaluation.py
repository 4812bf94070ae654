"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a plain projection into every filter that uses it, but never inlines a generator.
    """
    return explode(array(expr))
