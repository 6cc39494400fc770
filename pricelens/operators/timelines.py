"""Operators over the time-ordered fetches of each key.

A window partitioned by key alone would sort all fetches of a hot URL or host in one task. These windows
are partitioned by key and time slot: one hour, or one second within a skewed hour. State that crosses
slot boundaries comes from a small summary table with one row per key and slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    struct,
    unix_seconds,
    when,
)

from pricelens.functions.times import HOUR, period_index
from pricelens.operators.joins import find_hot_keys, is_hot_key
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.scratch import materialize


def time_slot(df: DataFrame, key: str) -> Column:
    """Return the start of each row's time slot in epoch seconds."""
    hour = period_index("fetched_at", HOUR) * HOUR
    return when(
        is_hot_key([key, hour], find_hot_keys(df, [key, hour])),
        unix_seconds("fetched_at"),
    ).otherwise(hour)


def sequence_observations(
    observations: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate observations and compute their lag, lead and run number per key, in fetch order.

    Adds these columns:
        previous: ``fetched_at`` and ``values`` of the previous observation; null for the first.
        next_at: ``fetched_at`` of the next observation; null for the last.
        run_no: 1-based number of the run of consecutive observations with equal values (null-safe comparison).
    """
    df = materialize(observations.distinct())
    df = df.withColumns(
        {
            "_slot": time_slot(df, key),
            "_seen": struct(*FETCH_ORDER, struct(*value_columns).alias("values")),
        }
    )
    slot_window = Window.partitionBy(key, "_slot").orderBy(*FETCH_ORDER)
    df = df.withColumns(
        {
            "previous": lag("_seen").over(slot_window),
            "next_at": lead("fetched_at").over(slot_window),
        }
    ).withColumn(
        "_changes",
        count_if(col("previous.values") != col("_seen.values")).over(slot_window),
    )

    key_window = Window.partitionBy(key).orderBy("_slot")
    is_run_start = ~col("_before.values").eqNullSafe(col("first.values"))
    cumulative_runs = F.sum(is_run_start.cast("bigint") + col("changes")).over(
        key_window
    )
    slot_summary = (
        df.groupBy(key, "_slot")
        .agg(
            F.min("_seen").alias("first"),
            F.max("_seen").alias("last"),
            F.max("_changes").alias("changes"),
        )
        .withColumns(
            {
                "_before": lag("last").over(key_window),
                "_after": lead("first").over(key_window),
            }
        )
        .select(
            key,
            "_slot",
            "_before",
            "_after",
            (cumulative_runs - col("changes")).alias("_first_run"),
        )
    )
    return df.join(slot_summary, [key, "_slot"]).select(
        *observations.columns,
        coalesce("previous", "_before").alias("previous"),
        coalesce("next_at", "_after.fetched_at").alias("next_at"),
        (col("_first_run") + col("_changes")).alias("run_no"),
    )


def join_as_of(
    events: DataFrame, states: DataFrame, key: str, state_alias: str
) -> DataFrame:
    """Join each event to the latest state of its key fetched at or before it, added as a struct column.

    The struct is null if all of the key's states are later. Events whose key has no state at all are
    dropped. Events are deduplicated, and no event-state pairs are generated.
    """
    state_columns = [name for name in states.columns if name not in (key, *FETCH_ORDER)]
    combined = events.select(
        key, "fetched_at", struct(*events.columns).alias("event")
    ).unionByName(
        states.select(
            key, "fetched_at", struct(*FETCH_ORDER, *state_columns).alias("state")
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(combined.distinct())
    timeline = timeline.withColumn("slot", time_slot(timeline, key))

    prior_slots_window = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_summary = (
        timeline.groupBy(key, "slot")
        .agg(F.max("state").alias("state"))
        .select(
            key,
            "slot",
            F.max("state").over(prior_slots_window).alias("carried"),
            (count("state").over(Window.partitionBy(key)) > 0).alias("has_state"),
        )
        .where("has_state")
    )
    slot_window = Window.partitionBy(key, "slot").orderBy("fetched_at")
    return (
        timeline.join(slot_summary, [key, "slot"])
        .withColumn(state_alias, coalesce(F.max("state").over(slot_window), "carried"))
        .where(col("event").isNotNull())
        .select("event.*", state_alias)
    )
