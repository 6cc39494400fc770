"""Exact-size sampling. Rows are ranked by a hash of the seed and key, so samples do not depend on row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64


def _build_sample_order(key: str, sample_size: int, seed: int) -> list[Column]:
    if sample_size < 0:
        raise ValueError("the size of a sample cannot be negative")
    return [xxhash64(lit(seed).cast("bigint"), key), col(key)]


def sample_rows(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows uniformly, or return all rows if there are fewer. ``key`` must be unique.

    Each task keeps only its top ``sample_size`` rows, which avoids a global sort.
    """
    return df.orderBy(*_build_sample_order(key, sample_size, seed)).limit(sample_size)


def sample_per_group(
    df: DataFrame, group_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each non-null group, or all rows of smaller groups. ``key`` must be unique.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    sample_rank = row_number().over(
        Window.partitionBy(group_col).orderBy(
            *_build_sample_order(key, sample_size, seed)
        )
    )
    return (
        df.dropna(subset=[group_col])
        .withColumn("_draw", sample_rank)
        .where(col("_draw") <= sample_size)
        .drop("_draw")
    )
