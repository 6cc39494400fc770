"""Price lookups for the competitor that has one page per product number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DoubleType

from pricelens.functions.text import amount, is_filled
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.picking import get_last_per_key
from pricelens.operators.sampling import sample_rows
from pricelens.plans.current_rows import get_distinct_product_numbers
from pricelens.schemas import FETCH_ORDER, TEXT, schema
from pricelens.sources.fetch_log import FetchLog, missing_page_reason
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sites import LOOKUP_SITE, Site
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

LOOKUP_PRICE_SCHEMA = schema(product_number=TEXT, price=DoubleType())
NOT_FOUND = 404


def look_up_prices(
    product_numbers: DataFrame, log: FetchLog, site: Site
) -> tuple[DataFrame, DataFrame]:
    """Return ``(prices, errors)``, with the ``url`` and raw ``new_price`` (null if missing) for each ``product_number``."""
    lookup_urls = materialize(
        product_numbers.select(
            "product_number", site.lookup.url("product_number").alias("url")
        )
    )
    pages = (
        log.with_urls(site.lookup.matches("url"))
        .focused_on(lookup_urls)
        .url_states("lookup_price")
    )
    fetch_results = materialize(lookup_urls.join(pages, "url", "left"))
    error_reason = coalesce(
        missing_page_reason(), when(col("lookup_price").isNull(), "no_price")
    )
    prices = fetch_results.select(
        "product_number", col("lookup_price").alias("new_price"), "url"
    )
    return prices, build_error_records(
        fetch_results, "lookup", "product_number", error_reason
    )


def competitor_number_lookup(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    sample_size: int = 2000,
    seed: int = 1,
    site: str = LOOKUP_SITE,
) -> DataFrame:
    """Look up a random sample of the product numbers that have no competitor price yet.

    Prices that are found are appended to the ``lookups`` store, which is initialised from ``lookup_rows``;
    failed lookups are written to ``errors``. A stored product number is never sampled again.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    competitor = tables.sites().named(site)
    store = tables.continued_in("lookup_rows", f"{output}/lookups")
    candidates = get_distinct_product_numbers(tables.read("product_rows")).subtract(
        get_distinct_product_numbers(store.read())
    )
    sampled_numbers = sample_rows(candidates, "product_number", sample_size, seed)
    prices, errors = look_up_prices(sampled_numbers, tables.rival_log(), competitor)
    write_errors(f"{output}/errors", errors)
    store.append(prices.dropna(subset=["new_price"]))
    return prices


def merge_lookup_prices(
    stored_prices: DataFrame, product_numbers: DataFrame, log: FetchLog, site: Site
) -> DataFrame:
    """Return ``old_price``, ``price`` and ``action`` for each stored product number and each new one that has a price."""
    log = log.with_urls(site.lookup.matches("url"))
    latest_fetches = get_last_per_key(
        log.rows.select("url", "status", *FETCH_ORDER), ["url"], *FETCH_ORDER
    )
    is_not_found = col("status").eqNullSafe(NOT_FOUND)
    updates = latest_fetches.join(
        log.current_pages("lookup_price"), "url", "left"
    ).select(
        site.lookup.value("url").alias("product_number"),
        is_not_found.alias("withdrawn"),
        when(~is_not_found, amount("lookup_price")).alias("fresh_price"),
    )
    old_prices = stored_prices.select(
        "product_number", col("price").alias("old_price"), lit(True).alias("is_stored")
    )
    is_withdrawn = col("withdrawn")
    fresh_price = col("fresh_price")
    is_stored = col("is_stored").isNotNull()
    action = (
        when(is_withdrawn, "deleted")
        .when(~is_stored, "inserted")
        .when(
            fresh_price.isNotNull() & ~fresh_price.eqNullSafe(col("old_price")),
            "updated",
        )
        .otherwise("unchanged")
    )
    price = when(is_withdrawn, None).otherwise(coalesce(fresh_price, "old_price"))
    return (
        old_prices.join(product_numbers, "product_number", "full")
        .join(updates, "product_number", "left")
        .where(is_stored | fresh_price.isNotNull())
        .select(
            "product_number", "old_price", price.alias("price"), action.alias("action")
        )
    )


def lookup_price_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = LOOKUP_SITE,
) -> DataFrame:
    """Upsert one competitor price per product number, deleting those whose page now returns 404.

    The ``lookup_prices`` table is initialised with the latest price per product number in ``lookup_rows``.
    """
    tables = Tables(spark, inputs)
    competitor = tables.sites().named(site)
    store = SnapshotStore(
        spark,
        f"{resolve_output_folder(spark, output)}/lookup_prices",
        LOOKUP_PRICE_SCHEMA,
    )
    if not store.exists():
        previous_lookups = (
            tables.read_or_empty("lookup_rows")
            .where(is_filled("product_number"))
            .drop("url")
        )
        latest_lookups = get_last_per_key(
            previous_lookups, ["product_number"], "line_no"
        )
        store.publish(
            latest_lookups.select("product_number", amount("new_price").alias("price"))
        )
    product_numbers = get_distinct_product_numbers(tables.read("product_rows"))
    merged = materialize(
        merge_lookup_prices(
            store.read(), product_numbers, tables.rival_log(), competitor
        )
    )
    store.publish(merged.where("action != 'deleted'").select(LOOKUP_PRICE_SCHEMA.names))
    return merged
