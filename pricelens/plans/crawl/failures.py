"""Crawl failure reports: retries, failed logins, truncated search results and missing prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pricelens.functions.text import amount, is_filled, strip, whole_number
from pricelens.functions.urls import host
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.joins import find_hot_keys, skew_join
from pricelens.operators.timelines import sequence_observations
from pricelens.plans.current_rows import get_distinct_skus, get_distinct_product_numbers
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import FetchLog, missing_page_reason
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import LOOKUP_SITE
from pricelens.sources.tables import Inputs, Tables


def is_throttled() -> Column:
    """Return whether the request was rate limited (HTTP 429)."""
    return col("status") == 429


def is_server_error() -> Column:
    """Return whether the response is a server error (HTTP 5xx)."""
    return col("status").between(500, 599)


def refetch_queue(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, retries: int = 2
) -> DataFrame:
    """List the competitor URLs whose latest fetch was a transient failure, with their consecutive failure counts.

    URLs with retries remaining are written to ``retry_frontier``, the rest to ``errors``.
    """
    log = Tables(spark, inputs).read("rival_pages")
    output = resolve_output_folder(spark, output)
    is_retryable = col("status").isNull() | is_throttled() | is_server_error()
    fetches = log.select("url", "site", "status", struct(*FETCH_ORDER).alias("at"))
    failures = fetches.where(is_retryable)
    last_non_retryable = (
        fetches.where(~is_retryable).groupBy("url").agg(F.max("at").alias("settled_at"))
    )
    queue = materialize(
        skew_join(
            failures.distinct(),
            last_non_retryable,
            ["url"],
            "left",
            hot=find_hot_keys(failures, ["url"]),
        )
        .where(col("settled_at").isNull() | (col("at") > col("settled_at")))
        .groupBy("url")
        .agg(
            max_by("site", "at").alias("site"),
            max_by("status", "at").alias("last_status"),
            F.max("at.fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
        )
        .withColumn(
            "action", when(col("n_failures") <= retries, "retry").otherwise("give_up")
        )
    )
    write_table(
        queue.where("action = 'retry'").drop("action"), f"{output}/retry_frontier"
    )
    error_reason = when(col("action") == "give_up", "retries_used_up")
    write_errors(
        f"{output}/errors", build_error_records(queue, "fetch", "url", error_reason)
    )
    return queue


def login_failure_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find runs of consecutive fetches where a storefront returned a login failure instead of the requested page."""
    responses = Tables(spark, inputs).shop_log().fetches().where("good or login_failed")
    observations = responses.select(
        host("url").alias("host"), "url", *FETCH_ORDER, "login_failed"
    )
    return (
        sequence_observations(observations, "host", ["login_failed"])
        .where("login_failed")
        .groupBy("host", "run_no")
        .agg(
            min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_fetches"),
            count_distinct("url").alias("n_urls"),
            every(col("next_at").isNotNull()).alias("recovered"),
        )
        .drop("run_no")
    )


def search_result_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether each search results page shows the total number of results reported by the site."""
    log = Tables(spark, inputs).rival_log()
    pages = log.current_pages(
        "result_list", "result_links", "shown_counter", "total_counter"
    )
    result_counts = pages.where("result_list").select(
        "url",
        whole_number("shown_counter").alias("n_shown"),
        whole_number("total_counter").alias("n_total"),
        array_size("result_links").cast("bigint").alias("n_links"),
    )
    return result_counts.withColumn("complete", col("n_shown") >= col("n_total"))


def find_missing_price_errors(
    work_items: DataFrame, log: FetchLog, stage_selectors: dict[str, str]
) -> DataFrame:
    """Return error records for work items (``stage``, ``url``) where the stage's selector yields no price."""
    price_text = coalesce(
        *(
            when(col("stage") == stage, col(selector))
            for stage, selector in stage_selectors.items()
        )
    )
    price_error = when(~is_filled(strip(price_text)), "no_price").when(
        amount(price_text).isNull(), "bad_price"
    )
    joined = work_items.join(log.url_states(*stage_selectors.values()), "url", "left")
    reason = coalesce(missing_page_reason(), price_error)
    return joined.select(
        "stage", col("url").alias("key"), reason.alias("reason")
    ).dropna(subset=["reason"])


def reject_counts_by_stage(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = LOOKUP_SITE,
) -> DataFrame:
    """Count the product pages, product number lookups and searches that yield no price, by stage and reason.

    Writes the individual error records to ``errors``.
    """
    tables = Tables(spark, inputs)
    sites = tables.sites()
    lookup = sites.named(site).lookup
    product_numbers = get_distinct_product_numbers(tables.read("product_rows"))

    def build_work_items(stage: str, df: DataFrame) -> DataFrame:
        return df.select(lit(stage).alias("stage"), "url").dropna().distinct()

    details = build_work_items("detail", tables.read("catalogue_rows"))
    lookups = build_work_items(
        "lookup", product_numbers.select(lookup.url("product_number").alias("url"))
    )
    searches = build_work_items(
        "search",
        get_distinct_skus(tables.read("price_list")).select(
            sites.each_search("search_term")
        ),
    )
    rival_log = tables.rival_log().with_urls(
        lookup.matches("url") | sites.is_search("url")
    )
    rejects = write_errors(
        f"{resolve_output_folder(spark, output)}/errors",
        find_missing_price_errors(details, tables.shop_log(), {"detail": "our_price"}),
        find_missing_price_errors(
            lookups.union(searches),
            rival_log,
            {"lookup": "lookup_price", "search": "tag_price"},
        ),
    )
    return rejects.groupBy("stage", "reason").agg(count("*").alias("n_urls"))
