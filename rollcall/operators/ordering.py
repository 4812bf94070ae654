"""Ranks and streaks, computed without sorting a whole table or a whole group in one task.

When a full ordering is needed, rows are split into range partitions of roughly equal size. Each
partition is processed independently, then adjusted by an offset carried over from earlier ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from rollcall.functions.arithmetic import coalesce_zero
from rollcall.storage.workspace import checkpoint, materialize

Order = Sequence[Column | str]


def validate_top_k(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is a positive integer."""
    if isinstance(k, bool) or not isinstance(k, int) or k <= 0:
        raise ValueError(f"k must be a positive whole number, not {k!r}")


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Each task emits only its local top ``k`` rows per group, so large groups add no shuffle cost.
    For groups, Spark applies this up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    validate_top_k(k)
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = df.withColumn("rank", rank).filter(col("rank") <= k)
    else:
        top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        ranked = top_rows.withColumn("rank", monotonically_increasing_id() + 1)
    other_cols = [name for name in df.columns if name not in by]
    return ranked.select(*by, col("rank").cast("long"), *other_cols)


def rank_all(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based ``rank`` to every row."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = checkpoint(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered.groupBy("_slice").agg(F.min("_number"), count("*")).collect()
    )
    offsets, next_rank = [], 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [next_rank - first_row_id]
        next_rank += n_rows
    rank = expr(
        f"_number + array({', '.join(f'{offset}L' for offset in offsets or [0])})[_slice]"
    )
    return numbered.select(rank.alias("rank"), *df.columns)


def rank_within(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, for groups of any size."""
    partitioned, window = _range_partition(df, key, order)
    ranked = materialize(
        partitioned.withColumn("rank", row_number().over(window).cast("long"))
    )
    sizes = ranked.groupBy(key, "_slice").count()
    carry = F.sum("count").over(
        _preceding_rows(Window.partitionBy(key).orderBy("_slice"))
    )
    return _with_partition_carry(ranked, sizes, key, carry).select(
        *df.columns, (col("rank") + coalesce_zero("_carry")).alias("rank")
    )


def with_streaks(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Add ``streak_before``: the number of consecutive failures immediately before each row.

    The input column ``failures`` is 0 for a success, and otherwise the number of failed attempts
    that the row represents.
    """
    partitioned, window = _range_partition(df, key, order)
    # A streak is the running failure count minus its value at the last success.
    running_total = col("_so_far")
    total_at_success = when(col("failures") == 0, running_total)
    local_totals = checkpoint(
        partitioned.withColumn(
            "_so_far", coalesce_zero(F.sum("failures").over(_preceding_rows(window)))
        ).withColumn(
            "_at_success", F.max(total_at_success).over(_preceding_rows(window))
        )
    )

    carry_window = _preceding_rows(Window.partitionBy(key).orderBy("_slice"))
    summaries = (
        local_totals.groupBy(key, "_slice")
        .agg(
            F.sum("failures").alias("failures"),
            F.max(total_at_success).alias("_at_success"),
        )
        .withColumn("_so_far", coalesce_zero(F.sum("failures").over(carry_window)))
    )
    carry = running_total - coalesce_zero(
        F.max(running_total + col("_at_success")).over(carry_window)
    )
    streak = coalesce(
        running_total - col("_at_success"), running_total + coalesce_zero("_carry")
    )
    return _with_partition_carry(local_totals, summaries, key, carry).select(
        *df.columns, streak.alias("streak_before")
    )


def _range_partition(
    df: DataFrame, key: str, order: Order
) -> tuple[DataFrame, WindowSpec]:
    partitioned = df.repartitionByRange(key, *order).withColumn(
        "_slice", spark_partition_id()
    )
    return partitioned, Window.partitionBy(key, "_slice").orderBy(*order)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_partition_carry(
    df: DataFrame, summaries: DataFrame, key: str, carry: Column
) -> DataFrame:
    # Only a partition's first group can start in an earlier partition, so the broadcast has at
    # most one row per partition.
    carries = summaries.select(key, "_slice", carry.alias("_carry")).filter(
        "_carry > 0"
    )
    return df.join(broadcast(carries), [key, "_slice"], "left")
