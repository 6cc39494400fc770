"""Restartable pipeline that builds the published price list from delivered price files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StructType

from pricelens.functions.text import search_term
from pricelens.operators.fingerprints import fingerprint
from pricelens.operators.joins import skew_join
from pricelens.plans.competitors.market import is_undercut, proposed_price
from pricelens.plans.competitors.offers import get_positive_offers
from pricelens.plans.current_rows import get_distinct_skus
from pricelens.plans.price_list.names import with_unique_names
from pricelens.plans.price_list.updates import apply_latest_updates, load_valid_updates
from pricelens.profiles import profile_digest
from pricelens.schemas import PRICE_LINE_SCHEMA, TEXT, schema
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_csv
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

OFFER_SCHEMA = schema(search_term=TEXT, site=TEXT, price=DoubleType())


def _stage(
    folder: str,
    stage_schema: StructType,
    dependencies: list[DataFrame],
    compute: Callable[[], DataFrame],
    *settings: str,
) -> DataFrame:
    """Return a stage's output, cached by a fingerprint of its inputs and settings and computed only on a cache miss."""
    store = SnapshotStore(
        dependencies[0].sparkSession,
        f"{folder}/{fingerprint(dependencies, *settings)}",
        stage_schema,
    )
    return (
        store.read()
        if store.exists()
        else store.publish(compute().select(stage_schema.names))
    )


def price_list_publication_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Merge price updates, reprice products undercut by competitors, add display names, and write the final list.

    Writes ``final_price_list.csv``. The ``merged`` and ``offers`` stages are skipped on restart, and recomputed when
    their input or the profile changes. Rows that cannot be merged are quarantined as in ``price_list_upsert``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    price_list = tables.read("price_list")
    updates = load_valid_updates(tables, output, files)
    merged = _stage(
        f"{output}/merged",
        PRICE_LINE_SCHEMA,
        [price_list, updates],
        lambda: apply_latest_updates(price_list, updates),
    )
    fetch_log = tables.rival_log()
    offers = _stage(
        f"{output}/offers",
        OFFER_SCHEMA,
        [
            merged.select("oemsku"),
            tables.read("rival_sites"),
            fetch_log.rows.select("fetch_id"),
        ],
        lambda: get_positive_offers(fetch_log, tables.sites()).join(
            get_distinct_skus(merged), "search_term", "semi"
        ),
        profile_digest(fetch_log.profile),
    )

    lowest_prices = offers.groupBy("search_term").agg(
        F.min("price").alias("lowest_price")
    )
    priced_rows = (
        skew_join(
            merged.withColumn("search_term", search_term("oemsku")),
            lowest_prices,
            ["search_term"],
            "left",
        )
        .withColumn("repriced", is_undercut())
        .withColumn(
            "final_price",
            when(col("repriced"), proposed_price()).otherwise(col("list_price")),
        )
    )
    final_price_list = materialize(
        with_unique_names(materialize(priced_rows.drop("search_term"))).drop("n_before")
    )
    write_csv(final_price_list, f"{output}/final_price_list.csv")
    return final_price_list
