"""Price-list consistency checks and reconciliation against the shop's products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    when,
)

from pricelens.functions.text import amount, is_filled, positive_or_null, search_term
from pricelens.plans.current_rows import (
    get_latest_price_entries,
    get_latest_product_records,
)
from pricelens.sources.tables import Inputs, Tables


def sku_term_collisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find distinct SKUs that normalize to the same search term and would therefore get the same competitor prices."""
    lines = Tables(spark, inputs).read("price_list").dropna(subset=["oemsku"])
    return (
        lines.groupBy(search_term("oemsku").alias("search_term"))
        .agg(
            sort_array(collect_set("oemsku")).alias("skus"),
            count("*").alias("n_lines"),
            count_distinct("brand").alias("n_brands"),
        )
        .where(array_size("skus") > 1)
    )


def price_list_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the price list with the shop by search term, flagging missing products and lowest-price mismatches."""
    tables = Tables(spark, inputs)
    list_prices = (
        get_latest_price_entries(
            tables.read("price_list").select("line_no", "oemsku", "list_price")
        )
        .groupBy("search_term")
        .agg(
            count("*").alias("n_entries"),
            F.min(positive_or_null("list_price")).alias("list_price"),
        )
    )
    shop_prices = (
        get_latest_product_records(
            tables.read("product_rows").select(
                "line_no", "url", "product_number", "our_price"
            )
        )
        .groupBy(search_term("product_number").alias("search_term"))
        .agg(
            count("*").alias("n_records"),
            F.min(positive_or_null(amount("our_price"))).alias("shop_price"),
        )
    )
    same_price = col("list_price").cast("double") == col("shop_price")
    outcome = (
        when(col("n_records") == 0, "list_only")
        .when(col("n_entries") == 0, "shop_only")
        .when(same_price, "same_price")
        .when(~same_price, "price_differs")
        .otherwise("unpriced")
    )
    return (
        list_prices.join(shop_prices, "search_term", "full")
        .where(is_filled("search_term"))
        .fillna(0, ["n_entries", "n_records"])
        .select(
            "search_term",
            "n_entries",
            "n_records",
            "list_price",
            "shop_price",
            outcome.alias("outcome"),
        )
    )
