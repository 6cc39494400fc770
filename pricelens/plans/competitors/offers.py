"""Extract offers: the price of a SKU on each competitor's search page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from pricelens.functions.text import amount, search_term
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.joins import skew_join
from pricelens.operators.sampling import sample_per_group
from pricelens.plans.current_rows import get_distinct_skus
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import (
    FetchLog,
    is_successful_fetch,
    missing_page_reason,
)
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import Sites
from pricelens.sources.tables import Inputs, Tables


def get_current_offers(log: FetchLog, sites: Sites) -> DataFrame:
    """Return the nullable ``price`` from the current search page for each ``site`` and ``search_term``."""
    pages = log.with_urls(sites.is_search("url")).current_pages("tag_price")
    return pages.select(sites.searched_for("url"), amount("tag_price").alias("price"))


def get_positive_offers(log: FetchLog, sites: Sites) -> DataFrame:
    """Return the current offers with a positive price."""
    return get_current_offers(log, sites).where("price > 0")


def get_priced_search_fetches(log: FetchLog, sites: Sites) -> DataFrame:
    """Return all successful search page fetches, current or historical, with a positive ``price`` and their ``url``."""
    fetches = (
        log.with_urls(sites.is_search("url"))
        .good_fetches("tag_price")
        .withColumnRenamed("site", "logged_site")
    )
    priced_fetches = fetches.withColumn("price", amount("tag_price")).where("price > 0")
    return priced_fetches.select(*FETCH_ORDER, "logged_site", "url", "price")


def get_priced_searches(log: FetchLog, sites: Sites) -> DataFrame:
    """Return the rows of :func:`get_priced_search_fetches` with their site and search term.

    ``site`` and ``search_term`` are parsed from the URL; ``logged_site`` is the site recorded in the log.
    """
    return get_priced_search_fetches(log, sites).select(
        *FETCH_ORDER, "logged_site", sites.searched_for("url"), "price"
    )


def _search_outcome() -> Column:
    price_error = when(col("tag_price").isNull(), "no_tag").when(
        col("price").isNull(), "bad_price"
    )
    return coalesce(missing_page_reason(), price_error, lit("priced"))


def with_search_outcomes(searches: DataFrame, log: FetchLog) -> DataFrame:
    """Add the current page's ``fetched_at`` and ``price``, and the search ``outcome``, to each search ``url``."""
    joined = searches.join(log.url_states("tag_price"), "url", "left").withColumn(
        "price", amount("tag_price")
    )
    return joined.select(
        *searches.columns, "fetched_at", "price", _search_outcome().alias("outcome")
    )


def competitor_offers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str | None = None,
) -> DataFrame:
    """Look up each SKU's price at each competitor, recording the reason for any missing price.

    Writes ``offers``, partitioned by site. If ``site`` is given, only that partition is overwritten.
    """
    tables = Tables(spark, inputs)
    sites = Sites((tables.sites().named(site),)) if site else tables.sites()
    searches = get_distinct_skus(tables.read("price_list")).select(
        "oemsku", sites.each_search("search_term")
    )
    offers = with_search_outcomes(
        searches, tables.rival_log().with_urls(sites.is_search("url"))
    )
    return write_table(
        offers,
        f"{resolve_output_folder(spark, output)}/offers",
        ["site"],
        keep_other_partitions=bool(site),
    )


def pivot_prices_by_site(
    price_list: DataFrame, offers: DataFrame, sites: Sites
) -> DataFrame:
    """Pivot offers (``search_term``, ``site``, ``price``) to ``<site>_price`` columns and join to the price list."""
    price_cols = [
        F.min(when(col("site") == name, col("price"))).alias(f"{name}_price")
        for name in sites.names
    ]
    pivoted = offers.groupBy("search_term").agg(*price_cols)
    keyed = price_list.withColumn("search_term", search_term("oemsku"))
    return skew_join(keyed, pivoted, ["search_term"], "left").drop("search_term")


def full_price_comparison(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add each competitor's price to every row of the price list.

    Writes ``full_price_comparison.csv``. Parse errors from a CSV price list are written to ``errors``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    sites = tables.sites()
    sheet = tables.sheet("price_list", required=["oemsku"])
    comparison = materialize(
        pivot_prices_by_site(
            sheet.rows, get_current_offers(tables.rival_log(), sites), sites
        )
    )
    write_errors(f"{output}/errors", sheet.errors)
    return sheet.hand_back(comparison, f"{output}/full_price_comparison.csv")


def brand_sample_price_comparison(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    rows_per_brand: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Sample price list rows per brand and add each competitor's price.

    Writes ``price_comparison.csv``. Malformed input and searches without a price are written to ``errors``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    sites = tables.sites()
    sheet = tables.sheet("price_list", required=["brand", "oemsku"])
    sample = materialize(
        sample_per_group(sheet.rows, "brand", "line_no", rows_per_brand, seed)
    )
    searches = (
        get_distinct_skus(sample)
        .select("search_term")
        .distinct()
        .select("*", sites.each_search("search_term"))
    )
    log = tables.rival_log().with_urls(sites.is_search("url")).focused_on(searches)
    offers = materialize(with_search_outcomes(searches, log))
    search_errors = build_error_records(
        offers.where("price is null"), "search", "url", col("outcome")
    )
    write_errors(f"{output}/errors", search_errors, sheet.errors)
    return sheet.hand_back(
        pivot_prices_by_site(sample, offers, sites), f"{output}/price_comparison.csv"
    )


def competitor_search_frontier(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List the search URLs, across all terms and competitors, that have no usable page yet.

    Writes ``search_frontier``, partitioned by site.
    """
    tables = Tables(spark, inputs)
    sites = tables.sites()
    price_list = tables.read("price_list").dropna(subset=["oemsku"])
    terms = price_list.groupBy(search_term("oemsku").alias("search_term")).agg(
        count("*").alias("n_lines")
    )
    fetch_stats = (
        tables.read("rival_pages")
        .where(sites.is_search("url"))
        .groupBy("url")
        .agg(
            count_distinct("fetch_id").alias("n_attempts"),
            bool_or(is_successful_fetch()).alias("has_page"),
        )
    )
    frontier = (
        terms.select("*", sites.each_search("search_term"))
        .join(fetch_stats, "url", "left")
        .where(missing_page_reason().isNotNull())
        .fillna(0, ["n_attempts"])
        .select("site", "search_term", "url", "n_lines", "n_attempts")
    )
    return write_table(
        frontier, f"{resolve_output_folder(spark, output)}/search_frontier", ["site"]
    )
