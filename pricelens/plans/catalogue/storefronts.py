"""Consistency checks of storefront product pages against their own listings and against other storefronts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
)

from pricelens.functions.text import amount, is_available
from pricelens.functions.urls import canonical, host, product_number
from pricelens.operators.joins import skew_join
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.catalogue.discovery import DISCOVERY_SELECTORS, Discovery
from pricelens.plans.catalogue.store import has_product_field
from pricelens.schemas import FETCH_ORDER, PRODUCT_FIELDS
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import Inputs, Tables


def unlisted_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find products that have a page in a storefront but appear in none of its stored listings.

    Products are keyed by product number, falling back to the canonical URL, and reported with their latest
    page. Storefronts where discovery found no products are excluded.
    """
    discovery = Discovery(
        Tables(spark, inputs).shop_log(), (*DISCOVERY_SELECTORS, *PRODUCT_FIELDS)
    )
    product_key = coalesce(nullif(product_number("url"), lit("")), canonical("url"))
    join_keys = {"host": host("url"), "product": product_key}
    listed_products = materialize(
        discovery.products().withColumns(join_keys).select(*join_keys).distinct()
    )
    pages = discovery.pages.where(has_product_field()).select(
        "url", *FETCH_ORDER, "our_price", "stock_status"
    )
    eligible_pages = skew_join(
        pages.withColumns(join_keys),
        listed_products.select("host").distinct(),
        ["host"],
        "left_semi",
    )
    return (
        get_last_per_key(eligible_pages, list(join_keys), *FETCH_ORDER)
        .join(listed_products, list(join_keys), "left_anti")
        .select(
            "url",
            product_number("url").alias("product_number"),
            "fetched_at",
            amount("our_price").alias("price"),
            is_available("stock_status").alias("available"),
        )
    )


def storefront_price_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find product numbers whose latest retail price differs across the shop's own storefronts."""
    pages = (
        Tables(spark, inputs)
        .shop_log()
        .with_urls(product_number("url") != "")
        .current_pages("our_price")
    )
    prices = pages.select(
        product_number("url").alias("product_number"),
        host("url").alias("host"),
        amount("our_price").alias("price"),
        *FETCH_ORDER,
    )
    sort_key = struct("price", "host")
    return (
        get_last_per_key(
            prices.where("price > 0"), ["product_number", "host"], *FETCH_ORDER
        )
        .groupBy("product_number")
        .agg(
            count("*").alias("n_storefronts"),
            F.min("price").alias("lowest_price"),
            min_by("host", sort_key).alias("lowest_host"),
            F.max("price").alias("highest_price"),
            max_by("host", sort_key).alias("highest_host"),
        )
        .where("lowest_price < highest_price")
        .withColumn("price_ratio", col("highest_price") / col("lowest_price"))
    )
