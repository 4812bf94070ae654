"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the operator's working columns."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unwrap(wrapped: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Flatten the ``row`` struct. Each result replaces a column of the same name or is appended."""
    row = col("row")
    for name, column in (results or {}).items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")


def join_key(*columns: Column | str) -> Column:
    """Build a null-safe composite join key from the given columns."""
    values = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(value.alias(f"part{i}") for i, value in enumerate(values)))
