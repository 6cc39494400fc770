"""Disambiguate duplicate names, first with qualifiers and then with numeric suffixes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    when,
)

from pricelens.operators.counting import with_running_sum
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import IterationState, materialize

_NUMBERED_NAME = r"(?s)\A(.*) \(([1-9][0-9]{0,17})\)\z"


def qualify_duplicate_names(
    df: DataFrame, qualifier_cols: Sequence[str], separator: str
) -> DataFrame:
    """Append distinguishing qualifiers to each duplicate ``name`` until none can disambiguate it further.

    Rows sharing a name append the first qualifier on which they differ, if they have a value for it. The new name may
    collide with an existing one, so the process repeats. Each row uses a qualifier at most once, and null or empty
    qualifiers are skipped. Null names stay null. The qualifier columns are dropped from the result.
    """
    state = IterationState()
    discriminator = col("_telling")
    df = state.replace(df.fillna("", list(qualifier_cols)))
    first_differing_col = coalesce(
        *(when(F.min(column) != F.max(column), column) for column in qualifier_cols)
    )
    suffix = coalesce(
        *(
            when((discriminator == column) & (col(column) != ""), col(column))
            for column in qualifier_cols
        )
    )
    updates = {
        column: when(discriminator == column, "").otherwise(col(column))
        for column in qualifier_cols
    }
    updates["name"] = coalesce(concat("name", lit(separator), suffix), "name")
    while True:
        name_groups = df.dropna(subset=["name"]).groupBy("name")
        resolvable_names = materialize(
            name_groups.agg(first_differing_col.alias("_telling")).dropna()
        )
        if resolvable_names.isEmpty():
            return df.drop(*qualifier_cols)
        df = state.replace(
            skew_join(df, resolvable_names, ["name"], "left")
            .withColumns(updates)
            .drop("_telling")
        )


def number_duplicate_names(df: DataFrame, order_col: str) -> DataFrame:
    """Append " (2)", " (3)", etc. to each occurrence of a ``name`` after the first, ordered by ``order_col``.

    ``order_col`` must hold unique integers. Suffixes that would collide with an existing name are skipped, so all
    resulting names are unique. Null names stay null.

    Suffixes are computed without probing. There are t - j free numbers below the j-th taken number t, so exactly the
    occurrences after the first t - j skip it. Both j and each occurrence's position are running sums, which avoids
    sending all rows of a frequent name to one task.
    """
    is_taken = col("is_taken")
    sort_key = col("at")
    rank = col("rank")
    named_df = df.dropna(subset=["name"])
    occurrences = named_df.select(
        "name", lit(False).alias("is_taken"), col(order_col).alias("at")
    )
    base_name, suffix_number = (
        regexp_extract("name", _NUMBERED_NAME, group) for group in (1, 2)
    )
    existing_suffixes = named_df.where(col("name").endswith(")")).select(
        base_name, lit(True), suffix_number.try_cast("bigint").alias("at")
    )
    combined_df = occurrences.union(existing_suffixes.where(sort_key > 1).distinct())
    positions_df = materialize(
        with_running_sum(combined_df, ["name", "is_taken"], ["at"], lit(1), "rank")
        .where(is_taken | (rank > 1))
        .withColumns(
            {
                "place": when(is_taken, sort_key - rank).otherwise(rank),
                order_col: when(~is_taken, sort_key),
            }
        )
        .groupBy("name", "place", "is_taken", order_col)
        .count()
    )
    duplicates = with_running_sum(
        positions_df, ["name"], ["place", "is_taken"], col("count"), "n_passed"
    ).where(~is_taken)
    suffixes = duplicates.select(
        order_col, format_string(" (%d)", col("n_passed") + 1).alias("_suffix")
    )
    numbered_df = df.join(suffixes, order_col, "left").withColumn(
        "name", coalesce(concat("name", "_suffix"), "name")
    )
    return numbered_df.select(df.columns)
