"""Track competitor prices over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from pricelens.functions.text import amount, search_term
from pricelens.functions.times import utc_day
from pricelens.functions.urls import product_number
from pricelens.operators.picking import get_last_per_key
from pricelens.operators.timelines import join_as_of, sequence_observations
from pricelens.plans.competitors.offers import get_priced_searches
from pricelens.plans.current_rows import get_distinct_skus
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import PRICE_SELECTORS, FetchLog, page_price
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables


def get_price_observations(log: FetchLog) -> DataFrame:
    """Return the successful competitor fetches with a positive ``price``, regardless of page type."""
    fetches = log.good_fetches(*PRICE_SELECTORS)
    return fetches.select(
        "url", "site", "fetch_id", "fetched_at", page_price().alias("price")
    ).where("price > 0")


def competitor_price_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every price change between consecutive priced fetches of a competitor page."""
    observations = sequence_observations(
        get_price_observations(Tables(spark, inputs).rival_log()), "url", ["price"]
    )
    old_price = col("previous.values.price")
    new_price = col("price")
    return observations.where(old_price != new_price).select(
        "fetch_id",
        "site",
        "url",
        col("previous.fetched_at").alias("previous_at"),
        col("fetched_at").alias("changed_at"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        (new_price / old_price).alias("price_ratio"),
    )


def price_gap_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each price on a competitor's search page with the shop's latest price as of that fetch."""
    tables = Tables(spark, inputs)
    product_pages = (
        tables.shop_log().where(product_number("url") != "").good_fetches("our_price")
    )
    own_prices = product_pages.select(
        search_term(product_number("url")).alias("search_term"),
        *FETCH_ORDER,
        amount("our_price").alias("price"),
    )
    searches = get_priced_searches(tables.rival_log(), tables.sites()).drop("site")
    return join_as_of(
        searches, own_prices.where("price > 0"), "search_term", "own"
    ).select(
        "fetch_id",
        col("logged_site").alias("site"),
        "fetched_at",
        col("price").alias("rival_price"),
        col("own.price").alias("own_price"),
        col("own.fetched_at").alias("own_at"),
        (col("price") / col("own.price")).alias("price_ratio"),
    )


def daily_lowest_price(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    valid_days: int = 7,
) -> DataFrame:
    """Build a daily series of each SKU's lowest market price from irregular fetches.

    A site's price is forward-filled until its next observation, covering at most ``valid_days`` days
    and never past the end of the log. Writes ``daily_lowest_prices``, partitioned by day.
    """
    if valid_days < 1:
        raise ValueError("a price is valid at least on the day it is seen")
    tables = Tables(spark, inputs)
    log = tables.rival_log()
    series_keys = ["search_term", "site"]
    log_end_date = lit(log.rows.select(utc_day(F.max("fetched_at"))).first()[0]).cast(
        "date"
    )
    searches = (
        get_priced_searches(log, tables.sites())
        .drop("logged_site")
        .withColumn("day", utc_day("fetched_at"))
    )
    # Reduce each series to one row per day, regardless of how often its page was fetched.
    closing_prices = get_last_per_key(searches, [*series_keys, "day"], *FETCH_ORDER)
    next_day = lead("day").over(Window.partitionBy(*series_keys).orderBy("day"))
    lowest_prices = (
        closing_prices.withColumn(
            "last_day",
            least(date_add("day", valid_days - 1), date_sub(next_day, 1), log_end_date),
        )
        .withColumn("price_day", explode(sequence("day", "last_day")))
        .groupBy("search_term", "price_day")
        .agg(
            count("*").alias("n_sites"), F.min(struct("price", "site")).alias("lowest")
        )
    )
    prices = lowest_prices.join(
        get_distinct_skus(tables.read("price_list")), "search_term"
    ).select(
        "oemsku",
        "price_day",
        "n_sites",
        col("lowest.price").alias("lowest_price"),
        col("lowest.site").alias("lowest_site"),
    )
    return write_table(
        prices,
        f"{resolve_output_folder(spark, output)}/daily_lowest_prices",
        ["price_day"],
    )
