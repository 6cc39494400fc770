"""Compare the shop's prices with competitor prices. Only offers with a positive price are included."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lit,
    signum,
    sort_array,
    struct,
    when,
)

from pricelens.operators.medians import exact_medians, median_of_sorted
from pricelens.plans.competitors.offers import get_positive_offers
from pricelens.plans.current_rows import get_distinct_skus, get_latest_price_entries
from pricelens.schemas import MONEY
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_csv
from pricelens.sources.tables import Inputs, Tables

# An offer is an outlier if it differs from the median of at least this many offers by more than this factor.
OUTLIER_MIN_OFFERS = 3
OUTLIER_FACTOR = 2


def _collect_market_offers(tables: Tables) -> DataFrame:
    """Collect ``offers`` (``price``, ``site``) per ``search_term``, cheapest first, with at most one per site."""
    offers = get_positive_offers(tables.rival_log(), tables.sites())
    return offers.groupBy("search_term").agg(
        sort_array(collect_list(struct("price", "site"))).alias("offers")
    )


def _n_offers() -> Column:
    return coalesce(array_size("offers"), lit(0)).cast("bigint").alias("n_offers")


def _median_price() -> Column:
    return median_of_sorted(col("offers.price")).alias("median_price")


def price_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cheapest competitor, the median offer and the rank of the shop's price for each SKU."""
    tables = Tables(spark, inputs)
    entries = get_latest_price_entries(
        tables.read("price_list").drop("description", "unit_cost")
    ).where("list_price > 0")
    own_price = col("list_price").cast("double")
    lowest_offer = get("offers", 0)
    return entries.join(_collect_market_offers(tables), "search_term", "left").select(
        "oemsku",
        "brand",
        "list_price",
        _n_offers(),
        lowest_offer["price"].alias("lowest_price"),
        lowest_offer["site"].alias("lowest_site"),
        _median_price(),
        (own_price / lowest_offer["price"]).alias("price_ratio"),
        (array_size(F.filter("offers.price", lambda price: price < own_price)) + 1)
        .cast("bigint")
        .alias("price_rank"),
    )


def offer_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag offers far enough from a SKU's median to suggest a wrong search result or a price parsing error."""
    tables = Tables(spark, inputs)
    price = col("price")
    median = col("median_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    outliers = (
        _collect_market_offers(tables)
        .where(array_size("offers") >= OUTLIER_MIN_OFFERS)
        .select("search_term", inline("offers"), _median_price(), _n_offers())
        .withColumn("direction", direction)
        .dropna(subset=["direction"])
    )
    return (
        get_distinct_skus(tables.read("price_list"))
        .join(outliers, "search_term")
        .select("oemsku", "site", "price", "median_price", "n_offers", "direction")
    )


def _ending_in_99(price: Column) -> Column:
    return floor(price) + lit("0.99").cast(MONEY)


def _undercut_price() -> Column:
    lowest_price = col("lowest_price")
    return _ending_in_99(lowest_price) - when(
        _ending_in_99(lowest_price).cast("double") < lowest_price, 0
    ).otherwise(1)


def is_undercut() -> Column:
    """Return whether a row has a positive ``unit_cost`` and a ``list_price`` above ``lowest_price``. Never null."""
    return (
        (col("unit_cost") > 0)
        & (col("lowest_price") < col("list_price").cast("double"))
    ).eqNullSafe(True)


def proposed_price() -> Column:
    """Return the highest .99 price below ``lowest_price``, floored at the lowest one that covers ``unit_cost``."""
    return greatest(_undercut_price(), _ending_in_99(col("unit_cost"))).cast(MONEY)


def repricing_to_99(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """For each undercut SKU, propose the highest price ending in .99 below the lowest competitor price.

    If that price is below cost, the lowest .99 price that covers the cost is proposed instead.
    Writes ``price_proposals.csv``.
    """
    tables = Tables(spark, inputs)
    entries = get_latest_price_entries(
        tables.read("price_list").drop("brand", "description")
    ).where("unit_cost > 0")
    offers = get_positive_offers(tables.rival_log(), tables.sites())
    lowest_prices = offers.groupBy("search_term").agg(
        F.min("price").alias("lowest_price")
    )
    beats_market = (_undercut_price() >= _ending_in_99(col("unit_cost"))).alias(
        "beats_market"
    )
    proposals = materialize(
        entries.join(lowest_prices, "search_term")
        .where(is_undercut())
        .select(
            "oemsku",
            "unit_cost",
            "list_price",
            "lowest_price",
            proposed_price().alias("new_price"),
            beats_market,
        )
    )
    write_csv(proposals, f"{resolve_output_folder(spark, output)}/price_proposals.csv")
    return proposals


def brand_price_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute SKU coverage and the median competitor-to-shop price ratio for each brand and competitor."""
    tables = Tables(spark, inputs)
    sites = tables.sites()
    group_cols = ["brand", "site"]
    price_list = tables.read("price_list").drop("description", "unit_cost")
    entries = get_latest_price_entries(price_list).where(
        "brand is not null and list_price > 0"
    )
    own_price = col("list_price").cast("double")
    price = col("price")
    offers = entries.join(get_positive_offers(tables.rival_log(), sites), "search_term")
    ratios = materialize(
        offers.select(
            *group_cols,
            (price / own_price).alias("ratio"),
            (price < own_price).alias("cheaper"),
        )
    )
    counts = ratios.groupBy(*group_cols).agg(
        count("*").alias("n_offers"), count_if("cheaper").alias("n_cheaper")
    )
    return (
        entries.groupBy("brand")
        .agg(count("*").alias("n_skus"))
        .select("brand", sites.each_site(), "n_skus")
        .join(counts, group_cols, "left")
        .fillna(0, ["n_offers", "n_cheaper"])
        .withColumn("coverage", col("n_offers") / col("n_skus"))
        .join(
            exact_medians(ratios, group_cols, "ratio", "price_index"),
            group_cols,
            "left",
        )
    )


def site_pair_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each pair of competitors on the search terms for which both have a price.

    A term has at most one offer per site, so the fan-out is bounded at one row per pair of sites.
    """
    tables = Tables(spark, inputs)
    group_cols = ["site_a", "site_b"]
    price_a = col("price_a")
    price_b = col("price_b")
    pairs = materialize(
        _collect_market_offers(tables)
        .join(get_distinct_skus(tables.read("price_list")), "search_term", "left_semi")
        .select("offers", inline("offers").alias("price_a", "site_a"))
        .select("price_a", "site_a", inline("offers").alias("price_b", "site_b"))
        .where("site_a < site_b")
        .select(
            *group_cols,
            (price_a / price_b).alias("ratio"),
            signum(price_a - price_b).alias("sign"),
        )
    )
    counts = pairs.groupBy(*group_cols).agg(
        count("*").alias("n_common"),
        count_if(col("sign") < 0).alias("n_a_cheaper"),
        count_if(col("sign") > 0).alias("n_b_cheaper"),
    )
    return counts.join(
        exact_medians(pairs, group_cols, "ratio", "median_ratio"), group_cols
    )
