"""Scalable exact medians. Spark's ``median`` holds all distinct values of a group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    greatest,
    least,
    percentile_approx,
    shiftright,
    when,
)

from pricelens.operators.joins import skew_join

_ACCURACY = 10_000
# Quantile margin: five times the sketch's maximum rank error, so the bounds always contain the middle values.
compute_exact_medians = 5 / _ACCURACY


def median_of_sorted(values: Column) -> Column:
    """Return the median of a short sorted array (mean of the middle two for even lengths), or null if empty."""
    count = array_size(values)
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, ignoring nulls and omitting all-null groups. Scans ``df`` several times.

    A quantile sketch first gives lower and upper bounds on each median. Values are then clamped to
    those bounds, which preserves the middle ranks and leaves only about 0.1% of each group
    to be sorted.
    """
    non_null_df = df.select(*keys, value_col).dropna(subset=[value_col])
    bounds_df = non_null_df.groupBy(*keys).agg(
        percentile_approx(
            value_col,
            [0.5 - compute_exact_medians, 0.5 + compute_exact_medians],
            _ACCURACY,
        ).alias("bounds")
    )
    clamped = least(greatest(value_col, col("bounds")[0]), col("bounds")[1])
    counts = (
        skew_join(non_null_df, bounds_df, keys, nulls_match=True)
        .groupBy(*keys, clamped.alias(value_col))
        .count()
    )
    window = Window.partitionBy(*keys)
    ranked_df = counts.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy(value_col)),
            "size": F.sum("count").over(window),
        }
    )
    lower_median = F.min(when(col("rank") * 2 >= col("size"), col(value_col)))
    upper_median = F.min(when(col("rank") * 2 > col("size"), col(value_col)))
    return ranked_df.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias(output_col)
    )
