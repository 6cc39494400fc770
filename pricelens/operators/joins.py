"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricelens.functions.text import ColumnOrName

# Keys are counted in hash buckets to bound both the per-task shuffle size and the data collected to the driver.
_BUCKETS = 65_536
# Buckets with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 1_000
# Salts are hashed to partitions, so an even distribution needs many salts per partition's worth of rows.
_SALTS_PER_PARTITION = 32


def _bucket(keys: Sequence[ColumnOrName]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKETS)).cast("int")


def find_hot_keys(rows: DataFrame, keys: Sequence[ColumnOrName]) -> dict[int, int]:
    """Map each key hash bucket that would overload a partition to a salt count proportional to its size."""
    bucket_counts = rows.groupBy(_bucket(keys).alias("bucket")).count()
    large_buckets = collect_list(
        when(col("count") >= MIN_HOT_ROWS, struct("bucket", "count"))
    )
    ((total_rows, candidates),) = bucket_counts.agg(
        F.sum("count"), large_buckets
    ).collect()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_fraction = max(1 / (4 * partitions), 8 / _BUCKETS)
    return {
        bucket: ceil(count / total_rows * partitions * _SALTS_PER_PARTITION)
        for bucket, count in candidates
        if count / total_rows >= min_fraction
    }


def is_hot_key(keys: Sequence[ColumnOrName], hot: Mapping[int, int]) -> Column:
    """Return whether a row's key falls in a bucket reported by :func:`find_hot_keys`."""
    return _bucket(keys).isin(*hot)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot: Mapping[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Rows with hot keys are salted across many partitions, and only the lookup rows for hot keys are
    replicated per salt. The result matches a plain join regardless of which keys are treated as hot. Spark's
    built-in skew handling does not apply when the lookup side is an aggregate, as it is in most jobs here.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        nulls_match: whether to compare join keys with null-safe equality.
        hot: precomputed result of :func:`find_hot_keys`, for when ``rows`` is streaming or expensive to scan.
        partitions: partition count that overrides the session setting, for sizing the join to its inputs.
    """
    hot = find_hot_keys(rows, join_keys) if hot is None else hot
    join_keys = list(join_keys)
    if hot:
        salts_by_bucket = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
        n_salts = when(
            is_hot_key(join_keys, hot), salts_by_bucket[_bucket(join_keys)]
        ).otherwise(1)
        # The partition id spreads identical rows across salts and is stable across task retries.
        rows = rows.withColumn(
            "_salt",
            pmod(F.hash(*rows.columns).cast("long") + spark_partition_id(), n_salts),
        )
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0).cast("long"), n_salts - 1))
        )
        join_keys.append("_salt")
    if partitions:
        rows = rows.repartition(partitions, *join_keys)
        lookup = lookup.repartition(partitions, *join_keys)
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        (
            col(key).eqNullSafe(col(lookup_key))
            if nulls_match
            else col(key) == col(lookup_key)
        )
        for key, lookup_key in lookup_aliases.items()
    ]
    return rows.join(
        lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
    ).drop("_salt", *lookup_aliases.values())


def get_pending_rows(
    input_df: DataFrame, processed_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``input_df`` whose key is not in ``processed_df``, using a null-safe anti join."""
    return skew_join(
        input_df,
        processed_df.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        nulls_match=True,
    )
