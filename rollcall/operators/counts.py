"""Rankings and per-type totals over entity count tables (``entity_type, entity, n``)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc,
    explode,
    lit,
    when,
)

from rollcall.entity_types import ENTITY_TYPES, TOTAL, normalize_entity_type
from rollcall.functions.arithmetic import total
from rollcall.operators.ordering import rank_all, top_k

DEFAULT_TOP_K = 10


def add_up(counts: DataFrame) -> DataFrame:
    """Sum partial counts per entity, dropping entities whose total is zero."""
    return (
        counts.groupBy("entity_type", "entity")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def ranking_order() -> list[Column]:
    """Return the sort keys: mentions descending, then type and name in code point order."""
    return [desc("n"), asc("entity_type"), asc("entity")]


def top_entities(counts: DataFrame, k: int = DEFAULT_TOP_K, *by: str) -> DataFrame:
    """Return the ``k`` most mentioned entities, overall or per group. Ties may be truncated."""
    return top_k(counts, ranking_order(), k, by)


def top_shares(counts: DataFrame, by: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each group's top ``k`` entities with their ``share`` of the group's mentions."""
    totals = counts.groupBy(by).agg(F.sum("n").alias("n_all"))
    top_counts = top_entities(counts, k, by).join(totals, by)
    return top_counts.withColumn("share", col("n") / col("n_all")).drop("n_all")


def rank_entities(counts: DataFrame) -> DataFrame:
    """Return all entities in ranking order, with their ``rank``."""
    return rank_all(counts, ranking_order())


def type_summary(counts: DataFrame, *by: str) -> DataFrame:
    """Return exactly seven rows, overall or per group: the total, then types in report order."""
    sums = counts.groupBy(*by).agg(
        total("n").alias(TOTAL),
        *(_sum_mentions_of_type(name).alias(name) for name in ENTITY_TYPES),
    )
    return unpivot_to_lines(sums, "type_order", "entity_type", "n", first=0, by=by)


def type_counts(counts: DataFrame) -> DataFrame:
    """Sum mentions for each type present, adding a total row even if the input is empty."""
    per_type = counts.groupBy("entity_type").agg(F.sum("n").alias("n"))
    labels = array_distinct(array("entity_type", lit(TOTAL)))
    zero_total = counts.sparkSession.sql(
        "SELECT :label AS entity_type, 0L AS n", {"label": TOTAL}
    )
    subtotals = per_type.select(explode(labels).alias("entity_type"), "n").unionByName(
        zero_total
    )
    return subtotals.groupBy("entity_type").agg(F.sum("n").alias("n"))


def type_matrix(counts: DataFrame, by: str) -> DataFrame:
    """Pivot to one row per group, with mention counts for each of the six types and ``n_total``."""
    normalized = counts.withColumn(
        "entity_type", normalize_entity_type(col("entity_type"))
    )
    columns = (
        _sum_mentions_of_type(name).alias("n" + re.sub("([A-Z])", r"_\1", name).lower())
        for name in ENTITY_TYPES
    )
    return normalized.groupBy(by).agg(*columns, total("n").alias("n_total"))


def unpivot_to_lines(
    df: DataFrame,
    index_column: str,
    label_column: str,
    value_column: str,
    first: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot all columns except ``by`` into numbered rows labelled with the column name."""
    names = [name for name in df.columns if name not in by]
    stack_args = ", ".join(
        f"{i}L, '{name}', `{name}`" for i, name in enumerate(names, first)
    )
    return df.selectExpr(
        *by,
        f"stack({len(names)}, {stack_args}) AS ({index_column}, {label_column}, {value_column})",
    )


def _sum_mentions_of_type(entity_type: str) -> Column:
    return total(when(col("entity_type") == entity_type, col("n")))
