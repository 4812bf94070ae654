"""Word shape and context features, encoded as strings such as ``before=in``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    right,
)


def explode_with_context(df: DataFrame, sequence: Column, **offsets: int) -> DataFrame:
    """Explode a string array into rows with ``pos`` and the elements at the relative ``offsets``.

    Out-of-bounds offsets produce empty strings.
    """
    exploded = df.withColumn("_sequence", sequence).select(
        "*", posexplode_outer("_sequence").alias("pos", "_element")
    )
    context_columns = {
        name: coalesce(get("_sequence", col("pos") + offset), lit(""))
        for name, offset in offsets.items()
    }
    return (
        exploded.filter("pos >= 0")
        .withColumns(context_columns)
        .drop("_sequence", "_element")
    )


def shape(word: Column | str) -> Column:
    """Collapse runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``9``."""
    for pattern, symbol in (
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "9"),
    ):
        word = regexp_replace(word, pattern, symbol)
    return word


def ending(word: Column | str, length: int) -> Column:
    """Return the word's suffix of up to ``length`` characters."""
    return right(word, lit(length))


def build_feature_array(
    **feature_columns: Column | str | tuple[Column | str, ...],
) -> Column:
    """Build an array of ``name=value`` features. A tuple of columns produces a feature cross."""
    features = (
        concat_ws(
            "=", lit(name), *(feature if isinstance(feature, tuple) else [feature])
        )
        for name, feature in feature_columns.items()
    )
    return array(*features)
