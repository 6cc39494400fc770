"""Counting operators: duplicate keys, per-row group sizes and category counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from pricelens.operators.joins import skew_join
from pricelens.schemas import CATEGORY_COLUMNS
from pricelens.sources.scratch import materialize

_RANGE_BUCKET_BITS = 13


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Return the keys that occur more than once, including null keys, with their row counts."""
    return df.groupBy(*keys).agg(count("*").alias(count_col)).where(col(count_col) > 1)


def with_group_size(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add a column with the number of rows sharing each row's key. Null keys form one group.

    Uses a join because a window count would send all rows of a hot key to one task.
    """
    joined_df = skew_join(
        df, find_duplicate_keys(df, [key], count_col), [key], "left", nulls_match=True
    )
    return joined_df.fillna(1, [count_col])


def with_row_numbers(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers by ``order_col``, offsetting each range partition by the sizes of earlier ones."""
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("n").over(Window.orderBy("_range"))
    partition_stats = indexed_df.groupBy("_range").agg(
        count("*").alias("n"), F.max("_id").alias("last_id")
    )
    offsets = partition_stats.select(
        "_range", (cumulative_count - col("last_id")).alias("_shift")
    )
    return indexed_df.join(offsets, "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running sum of ``value`` per key, including the current row. Keys must be non-null.

    The first order column must be an integer with few duplicates per key, such as a line number. Each window covers one
    range bucket of that column and is offset by the totals of earlier buckets, which spreads a hot key over many tasks.
    """
    partition_cols = [*keys, "_stretch"]
    bucketed_df = df.withColumn(
        "_stretch", shiftright(order_cols[0], _RANGE_BUCKET_BITS)
    )
    bucket_totals = bucketed_df.groupBy(*partition_cols).agg(
        F.sum(value).alias("_total")
    )
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    ) - col("_total")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = bucketed_df.withColumn("_within", F.sum(value).over(running_window))
    joined_df = summed_df.join(
        bucket_totals.select(*partition_cols, bucket_offset.alias("_before")),
        partition_cols,
        "left",
    )
    return joined_df.select(
        *df.columns, (col("_before") + col("_within")).alias(output_col)
    )


def category_counts(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return ``n_rows`` per category and sub-category, plus a grand total row in which both are null.

    Rows with a null category or sub-category count only towards the total. Each condition adds a
    column counting the matching rows. Uses a single aggregation, so ``df`` may be a streaming DataFrame.
    """
    is_categorized = col("category_name").isNotNull() & col("sub_category").isNotNull()
    exploded_df = df.withColumn(
        "_grouped",
        explode(when(is_categorized, lit([False, True])).otherwise(lit([False]))),
    )
    return exploded_df.groupBy(
        *(when(col("_grouped"), col(name)).alias(name) for name in CATEGORY_COLUMNS)
    ).agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def ensure_total_row(counts: DataFrame) -> DataFrame:
    """Add a zero total row to the output of :func:`category_counts` if no rows were counted.

    The result is a single partition, as it has only one row per sub-category regardless of input size.
    """
    measure_cols = [name for name in counts.columns if name not in CATEGORY_COLUMNS]
    zero_total_df = counts.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in measure_cols)
    )
    combined_df = counts.unionByName(
        zero_total_df, allowMissingColumns=True
    ).repartition(1)
    return combined_df.groupBy(*CATEGORY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
