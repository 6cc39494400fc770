"""Deduplication rules for the shop's own tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from pricelens.functions.text import is_filled, search_term
from pricelens.operators.picking import get_first_per_key, get_last_per_key


def get_latest_price_entries(price_list: DataFrame) -> DataFrame:
    """Return the last price-list line for each SKU (its *entry*), with its ``search_term``."""
    entries = get_last_per_key(
        price_list.dropna(subset=["oemsku"]), ["oemsku"], "line_no"
    )
    return entries.withColumn("search_term", search_term("oemsku"))


def get_distinct_skus(price_list: DataFrame) -> DataFrame:
    """Return each distinct non-null ``oemsku`` in the price list, with its ``search_term``."""
    return (
        price_list.select("oemsku")
        .dropna()
        .distinct()
        .withColumn("search_term", search_term("oemsku"))
    )


def get_latest_product_records(product_rows: DataFrame) -> DataFrame:
    """Return the last row appended for each product URL (its *record*)."""
    return get_last_per_key(product_rows.dropna(subset=["url"]), ["url"], "line_no")


def get_first_listings(catalogue_rows: DataFrame) -> DataFrame:
    """Return the first catalogue line for each URL, which determines the product's name and catalogue placement."""
    return get_first_per_key(
        catalogue_rows.dropna(subset=["url"]), ["url"], "line_no"
    ).drop("line_no")


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a ``line_no`` column to a merged table so that other jobs can use it as input."""
    return df.select((monotonically_increasing_id() + 1).alias("line_no"), "*")


def get_distinct_product_numbers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty ``product_number`` values."""
    return df.select("product_number").where(is_filled("product_number")).distinct()
