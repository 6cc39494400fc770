"""Graph analysis of the shop's internal links and competitor redirects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    monotonically_increasing_id,
    when,
)

from pricelens.functions.urls import host
from pricelens.operators.graphs import breadth_first_search, chain_ends, page_rank
from pricelens.operators.joins import skew_join
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.catalogue.discovery import HOME_SUFFIX
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import PRICE_SELECTORS, FetchLog, page_price
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import Inputs, Tables


def is_internal() -> Column:
    """Return whether a link's ``target`` has the same host as its ``source``."""
    return host("target") == host("source")


def _extract_page_links(log: FetchLog) -> DataFrame:
    """Return each ``url`` that has a current page, with a unique ``page_id`` and its distinct link ``targets``."""
    pages = log.current_pages("all_links").select(
        "url", array_distinct("all_links").alias("targets")
    )
    return materialize(pages.withColumn("page_id", monotonically_increasing_id()))


def _links(pages: DataFrame, source_col: str = "url") -> DataFrame:
    return pages.select(
        col(source_col).alias("source"), explode("targets").alias("target")
    )


def broken_link_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each storefront's internal link targets that have no usable page, with a summary of their source pages."""
    log = Tables(spark, inputs).shop_log()
    pages = _extract_page_links(log)
    return (
        _links(pages)
        .where(is_internal())
        .groupBy(col("target").alias("url"))
        .agg(count("*").alias("n_sources"), F.min("source").alias("first_source"))
        .join(pages, "url", "left_anti")
        .join(log.attempts(), "url", "left")
        .fillna(0, ["n_attempts"])
    )


def crawl_depth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each shop page's click depth from a home page. Unreachable pages have a null depth."""
    pages = _extract_page_links(Tables(spark, inputs).shop_log())
    home_pages = pages.where(col("url").endswith(HOME_SUFFIX)).select(
        col("url").alias("node")
    )
    depths = breadth_first_search(_links(pages), home_pages).toDF(
        "url", "depth", "parent_url"
    )
    return pages.select("url").join(depths, "url", "left")


def page_priority(
    spark: SparkSession, inputs: Inputs, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank the shop's pages by PageRank to determine refetch priority."""
    pages = _extract_page_links(Tables(spark, inputs).shop_log())
    nodes = pages.select("url", col("page_id").alias("node"))
    resolved_links = skew_join(
        _links(pages, "page_id").withColumnRenamed("target", "url"), nodes, ["url"]
    )
    edges = materialize(
        resolved_links.select("source", col("node").alias("target")).where(
            "source != target"
        )
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("n_inlinks")
    )
    return (
        nodes.join(page_rank(nodes, edges, damping, iterations), "node")
        .join(in_degrees, "node", "left")
        .fillna(0, ["n_inlinks"])
        .drop("node")
    )


def redirect_resolution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve competitor redirect chains to their final URL, so that a moved product still yields a price.

    The outcome is ``page``, ``dead`` if the final URL has no usable page, or ``loop``.
    """
    log = Tables(spark, inputs).rival_log()
    latest_fetches = get_last_per_key(
        log.rows.select("url", "status", "redirect_to", *FETCH_ORDER),
        ["url"],
        *FETCH_ORDER
    )
    redirects = (
        latest_fetches.where(col("status").between(300, 399))
        .select("url", "redirect_to")
        .dropna()
    )
    chains = chain_ends(materialize(redirects.toDF("node", "next"))).toDF(
        "url", "final_url", "n_hops"
    )
    final_urls = chains.select(col("final_url").alias("url")).dropna()
    pages = log.focused_on(final_urls).current_pages(*PRICE_SELECTORS)
    prices = pages.select(
        col("url").alias("final_url"), "fetch_id", page_price().alias("price")
    )
    outcome = (
        when(col("final_url").isNull(), "loop")
        .when(col("fetch_id").isNull(), "dead")
        .otherwise("page")
    )
    return skew_join(chains, prices, ["final_url"], "left").select(
        *chains.columns, outcome.alias("outcome"), "price"
    )
