"""Consolidation of competitor prices into one per SKU and competitor, using the most reliable source available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pricelens.functions.text import amount
from pricelens.plans.current_rows import get_distinct_skus
from pricelens.plans.matching.hits import SkuSearch, is_match
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import ITEM_SITE, LOOKUP_SITE
from pricelens.sources.tables import Inputs, Tables


def _price_observation(evidence_type: str, price_column: str) -> Column:
    """Build a struct of a price and its source page. Observations sort by price, then evidence type, then URL."""
    return struct(
        amount(price_column).alias("price"),
        lit(evidence_type).alias("evidence"),
        "url",
        "fetched_at",
    ).alias("seen")


def competitor_price_consolidation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    item_site: str = ITEM_SITE,
    lookup_site: str = LOOKUP_SITE,
) -> DataFrame:
    """Merge search prices, matched items and number lookups into one price per SKU and competitor.

    Product pages take precedence over search pages. Only positive prices are used. Writes
    ``consolidated_prices``.
    """
    tables = Tables(spark, inputs)
    sites = tables.sites()
    log = tables.rival_log()
    skus = materialize(get_distinct_skus(tables.read("price_list")))
    lookup = sites.named(lookup_site).lookup
    search_prices = (
        log.with_urls(sites.is_search("url"))
        .current_pages("tag_price")
        .select(sites.searched_for("url"), _price_observation("search", "tag_price"))
        .join(skus, "search_term")
        .select("oemsku", "site", "seen")
    )
    lookup_prices = (
        log.with_urls(lookup.matches("url"))
        .current_pages("lookup_price")
        .join(skus, lookup.value("url") == col("oemsku"))
        .select(
            "oemsku", lit(lookup_site), _price_observation("lookup", "lookup_price")
        )
    )
    item_prices = (
        SkuSearch(skus, log, sites.named(item_site), "item_price")
        .hits.where(is_match())
        .select("query_sku", lit(item_site), _price_observation("item", "item_price"))
    )
    is_search = col("seen.evidence") == "search"
    observation = col("seen")
    prices = (
        search_prices.union(lookup_prices)
        .union(item_prices)
        .where("seen.price > 0")
        .groupBy("oemsku", "site")
        .agg(
            F.min(when(is_search, observation)).alias("search"),
            F.min(when(~is_search, observation)).alias("direct"),
        )
        .withColumn("best", coalesce("direct", "search"))
        .selectExpr(
            "oemsku",
            "site",
            "best.*",
            "search.price as search_price",
            "direct.price as direct_price",
        )
    )
    return write_table(
        prices, f"{resolve_output_folder(spark, output)}/consolidated_prices"
    )
