"""Price and stock history for the shop's own products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct
from pyspark.sql.types import DoubleType

from pricelens.functions.text import is_available
from pricelens.operators.joins import skew_join
from pricelens.operators.timelines import sequence_observations
from pricelens.plans.catalogue.store import (
    PRICE_COLUMNS,
    has_product_field,
    parse_prices,
)
from pricelens.schemas import FETCH_ORDER, LONG, PRODUCT_FIELDS, TEXT, TIMESTAMP, schema
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stores import AppendStore, SnapshotStore
from pricelens.sources.tables import Inputs, Tables

_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, DoubleType())
OBSERVATION_SCHEMA = schema(
    fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, **_PRICE_TYPES
)
PRICE_VERSION_SCHEMA = schema(
    url=TEXT,
    version_no=LONG,
    **_PRICE_TYPES,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    n_fetches=LONG,
)


def build_price_versions(observations: DataFrame) -> DataFrame:
    """Collapse each URL's consecutive observations with equal prices into one version, valid until the next starts."""
    return (
        sequence_observations(observations, "url", list(PRICE_COLUMNS))
        .groupBy("url", col("run_no").alias("version_no"), *PRICE_COLUMNS)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_at", struct(*FETCH_ORDER)).alias("valid_to"),
            count("*").alias("n_fetches"),
        )
    )


def update_versions(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Rebuild price versions only for URLs whose observation count differs from the count in the history."""
    signed_counts = (
        history.select("url", -col("n_fetches"))
        .union(observations.select("url", lit(1)))
        .toDF("url", "n")
    )
    stale_urls = materialize(
        signed_counts.groupBy("url")
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
        .select("url")
    )
    rebuilt_versions = build_price_versions(
        skew_join(observations, stale_urls, ["url"], "left_semi")
    )
    return skew_join(history, stale_urls, ["url"], "left_anti").unionByName(
        rebuilt_versions
    )


def product_price_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of the MSRP, retail and dealer prices on each product page.

    A late-arriving fetch can split an existing version, so each fetch's prices are retained in ``price_observations``.
    The log can be processed in any batches and in any order: ``price_history`` ends up identical to a full rebuild.
    """
    output = resolve_output_folder(spark, output)
    observation_store = AppendStore(
        spark, f"{output}/price_observations", OBSERVATION_SCHEMA
    )
    history_store = SnapshotStore(
        spark, f"{output}/price_history", PRICE_VERSION_SCHEMA
    )
    fetches = (
        Tables(spark, inputs)
        .shop_log()
        .good_fetches(*PRICE_COLUMNS.values())
        .withColumns(parse_prices())
    )
    priced_fetches = fetches.dropna(how="all", subset=list(PRICE_COLUMNS)).select(
        OBSERVATION_SCHEMA.names
    )
    observation_store.append_missing(priced_fetches.distinct(), ["fetch_id"])
    if history_store.exists():
        return history_store.publish(
            update_versions(history_store.read(), observation_store.read())
        )
    return history_store.publish(build_price_versions(observation_store.read()))


def stock_out_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each product's out-of-stock periods and when it was first observed back in stock."""
    fetches = (
        Tables(spark, inputs)
        .shop_log()
        .good_fetches(*PRODUCT_FIELDS)
        .where(has_product_field())
    )
    observations = fetches.select(
        "url", *FETCH_ORDER, is_available("stock_status").alias("available")
    )
    sort_key = struct(*FETCH_ORDER)
    return (
        sequence_observations(observations, "url", ["available"])
        .where("not available")
        .groupBy("url", "run_no")
        .agg(
            min_by("fetch_id", sort_key).alias("first_fetch_id"),
            F.min("fetched_at").alias("out_from"),
            max_by("next_at", sort_key).alias("back_at"),
            count("*").alias("n_fetches"),
        )
        .drop("run_no")
    )
