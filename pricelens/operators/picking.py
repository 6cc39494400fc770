"""Deduplicate to one row per key, selected by sort order.

These operators use aggregates rather than windows. Partial aggregation reduces each task's rows to one
per key before the shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def get_last_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _select_row_per_key(max_by, df, keys, order_cols)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return _select_row_per_key(min_by, df, keys, order_cols)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_picked")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
