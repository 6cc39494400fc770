"""Error tables: failures are recorded as (``stage``, ``key``, ``reason``) rows instead of raising exceptions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

from pricelens.functions.text import ColumnOrName, to_column
from pricelens.schemas import text_schema
from pricelens.sources.sinks import write_table

ERROR = text_schema("stage", "key", "reason")


def build_error_records(
    df: DataFrame, stage: str, key: ColumnOrName, *reasons: Column
) -> DataFrame:
    """Return one error record per input row and non-null reason."""
    reason = explode(array(*reasons))
    return (
        df.select(lit(stage), to_column(key).cast("string"), reason)
        .toDF(*ERROR.names)
        .dropna(subset=["reason"])
    )


def write_errors(path: str, *error_dfs: DataFrame) -> DataFrame:
    """Write a run's errors to a single table, overwriting the previous run's, and return the table."""
    return write_table(reduce(DataFrame.unionByName, error_dfs), path)
