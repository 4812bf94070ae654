"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Per-document sampling rates are chosen so that every source meets its token target while minimizing
the relative entropy to sampling each document once. The convex dual has one Lagrange multiplier per
source, the *tilt*, and gives each document the rate ``min(max_copies, exp(tilt * size))``. Newton's
method solves for the tilts, aggregating gradients and curvatures across the cluster, and systematic
rounding converts the rates to integer copy counts.

All steps are DataFrame operations. The solver runs on a per-source histogram of document sizes, so
large sources cost no more than small ones, and only scalars are collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    signum,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.rows import join_key, unwrap, wrap
from rollcall.operators.joins import fits_broadcast, lookup_join
from rollcall.operators.ordering import rank_all, rank_within
from rollcall.storage.workspace import materialize, release

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_STEPS = 100


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = when(isnull("source"), weights.get(None, default))
        for name, value in weights.items():
            weight = weight.when(col("source") == name, value)
        return sources.withColumn("weight", weight.otherwise(default))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_all(sources, [asc_nulls_last("source")])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(weights))[index]).drop("rank")

    return assign_weights


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    ``budget`` times the total size is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. A source's sampled size
    usually differs from its target by less than one short document, and never by much more than
    half its longest document. Copy counts are independent of partitioning.

    Null is treated as a separate source. Null sizes count as 0, and documents of size 0 get one
    copy. Duplicate rows and rows with null ids are sampled normally. Other columns are preserved.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    wrapped = wrap(
        documents,
        origin=join_key(source_column),
        size=zeroifnull(size).cast("long"),
        ticket=xxhash64(id_column, lit(seed)),
    ).withColumn("stratum", join_key("origin", "size"))
    sampling_keys = _add_row_ids(wrapped.drop("row"))
    histogram = materialize(
        sampling_keys.groupBy("stratum", "origin", "size").agg(
            count("*").alias("n_documents")
        )
    )
    sources = _allocate_targets(
        weights(_compute_source_stats(histogram)), budget, max_copies
    )
    with_tilts = lookup_join(
        histogram, _solve_tilts(histogram, sources, max_copies), "origin"
    )
    rounded = _round_rates(with_tilts.withColumn("rate", _sampling_rate(max_copies)))
    strata = materialize(
        _correct_rounding_residuals(rounded).drop(
            "origin", "size", "n_documents", "tilt"
        )
    )
    output_columns = ("size", "source_size", "target", "rate", "copies")
    return unwrap(
        _sample_extra_copies(wrapped, sampling_keys, strata),
        {name: col(name) for name in output_columns},
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unwrap(wrap(mixed, repeat=repeats))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and none may be negative")


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Materialize with a unique ``serial`` id so identical rows can be spread across tasks."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _compute_source_stats(histogram: DataFrame) -> DataFrame:
    stats = histogram.groupBy("origin").agg(
        expr("sum(n_documents * size) AS source_size"),
        expr(
            "try_divide(sum(1D * n_documents * size * size), sum(n_documents * size)) AS usual"
        ),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(nullif(size, 0)) AS longest"),
    )
    return materialize(stats).withColumn("source", col("origin.part0"))


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling until the budget is used up or every source is capped."""
    max_size = col("source_size").cast("double") * max_copies
    level = 0.0
    while True:
        is_capped = col("weight") * level > max_size
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        [(next_level,)] = sources.agg(try_divide(remaining, uncapped_weight)).collect()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(max_size, col("weight") * level))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") == 0, 1.0).when(col("target") == 0, 0.0).otherwise(rate)


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method. Sources are disjoint, so the Hessian is diagonal.

    Capped documents contribute no curvature, so a step can overshoot. A step that leaves the
    bracketing interval falls back to the geometric midpoint of that interval.
    """
    can_broadcast = fits_broadcast(sources)
    log_ratio = "ln(try_divide(target, source_size))"
    state = sources.selectExpr(
        "origin",
        "source_size",
        "target",
        f"{log_ratio} / if(target < {max_copies} * source_size, usual, shortest) AS tilt",
        f"least({log_ratio} / shortest, {log_ratio} / longest) AS low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) AS high",
    )
    steps = []
    while len(steps) < _MAX_STEPS:
        step = materialize(
            lookup_join(histogram, state, "origin", small=can_broadcast)
            .withColumn("rate", _sampling_rate(max_copies))
            .withColumn("taken", expr("rate * n_documents * size"))
            .groupBy(*state.columns)
            .agg(
                expr("sum(taken) - target AS gradient"),
                expr(f"sum(if(rate < {max_copies}, taken * size, 0)) AS curvature"),
            )
        )
        steps.append(step)
        if not step.filter(f"abs(gradient) > {_TOLERANCE} * target").count():
            release(*steps[:-1])
            return step.select("origin", "source_size", "target", "tilt")
        bracketed = step.withColumns(
            {
                "low": expr("if(gradient < 0, tilt, low)"),
                "high": expr("if(gradient > 0, tilt, high)"),
                "newton": expr("tilt - try_divide(gradient, curvature)"),
            }
        )
        next_tilt = f"""CASE WHEN abs(gradient) <= {_TOLERANCE} * target THEN tilt
                        WHEN newton > low AND newton < high THEN newton
                        ELSE sign(low) * sqrt(low * high) END"""
        state = bracketed.withColumn("tilt", expr(next_tilt)).select(*state.columns)
    raise RuntimeError(f"the tilts did not settle in {_MAX_STEPS} steps")


def _round_rates(strata: DataFrame) -> DataFrame:
    """Add each stratum's base ``copies`` and ``n_winners``, the number of rows with an extra copy.

    Rounding the cumulative sum in descending size order carries each error into the next stratum.
    """
    expected = F.sum(col("n_documents") * (col("rate") - floor("rate")))
    window = Window.partitionBy("origin").orderBy(desc("size"))
    running_total, previous_total = (
        F.round(
            zeroifnull(
                expected.over(window.rowsBetween(Window.unboundedPreceding, end))
            )
        )
        for end in (0, -1)
    )
    n_extra_copies = least((running_total - previous_total).cast("long"), "n_documents")
    return strata.withColumns({"copies": floor("rate"), "n_winners": n_extra_copies})


def _correct_rounding_residuals(strata: DataFrame) -> DataFrame:
    """Flip the rounding of each source's shortest documents while that reduces its residual."""
    source_window = Window.partitionBy("origin")
    preceding = source_window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sampled_size = F.sum(expr("(copies * n_documents + n_winners) * size")).over(
        source_window
    )
    n_adjustable = expr(
        "if(rate = copies, 0, if(missing > 0, n_documents - n_winners, n_winners))"
    )
    residual = F.abs("missing") - zeroifnull(
        F.sum(n_adjustable * col("size")).over(preceding)
    )
    n_adjusted = least(
        n_adjustable, greatest(F.round(try_divide(residual, "size")), lit(0))
    )
    return (
        strata.withColumn("missing", col("target") - sampled_size)
        .withColumn(
            "n_winners",
            col("n_winners") + (signum("missing") * n_adjusted).cast("long"),
        )
        .drop("missing")
    )


def _sample_extra_copies(
    df: DataFrame, sampling_keys: DataFrame, strata: DataFrame
) -> DataFrame:
    """Assign extra copies to the rows with the lowest id hash (``ticket``) in each stratum.

    Only the sampling keys are ranked; full rows are just compared with the cutoff hash. Rows with
    the same id share a hash, so they are ranked separately when only some of them can be selected.
    """
    ranked = rank_within(
        sampling_keys["stratum", "ticket", "serial"], "stratum", ["ticket", "serial"]
    )
    cutoffs = materialize(
        lookup_join(ranked, strata["stratum", "n_winners"], "stratum")
        .groupBy("stratum", "ticket")
        .agg(
            expr("count_if(rank <= n_winners) AS n_won"),
            expr("max(rank - n_winners) AS over"),
        )
        .filter("n_won > 0 AND over >= 0")
        .selectExpr("stratum", "ticket AS last_ticket", "n_won", "over > 0 AS is_split")
    )
    joined = lookup_join(
        df, materialize(strata.join(cutoffs, "stratum", "left")), "stratum", "left"
    )
    needs_tiebreak = expr("is_split <=> true AND ticket = last_ticket")
    resolved = joined.filter(~needs_tiebreak).withColumn(
        "wins", expr("ticket <= last_ticket")
    )
    if cutoffs.filter("is_split").count():
        tied = _add_row_ids(joined.filter(needs_tiebreak))
        tied = rank_within(
            tied, "stratum", [xxhash64(col("row").cast("string")), "serial"]
        )
        resolved = resolved.union(tied.select(*joined.columns, expr("rank <= n_won")))
    return resolved.withColumn("copies", expr("copies + if(wins, 1, 0)"))
