"""Streaming jobs over the competitor fetch log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from pricelens.functions.times import period_index, utc_hour
from pricelens.operators.joins import find_hot_keys, skew_join
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.competitors.offers import get_priced_search_fetches
from pricelens.plans.competitors.trends import get_price_observations
from pricelens.plans.crawl.failures import is_server_error, is_throttled
from pricelens.plans.current_rows import get_distinct_skus, get_latest_price_entries
from pricelens.plans.matching.hits import IDENTIFIER_COLUMNS, PAIR_KEY
from pricelens.schemas import FETCH_ORDER, LONG, TEXT, TIMESTAMP, schema
from pricelens.sources.fetch_log import is_successful_fetch
from pricelens.sources.scratch import materialize
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import ITEM_SITE
from pricelens.sources.tables import Inputs
from pricelens.streaming.runner import StreamJob

CRAWL_RUN_SCHEMA = schema(
    site=TEXT, started_at=TIMESTAMP, ended_at=TIMESTAMP, n_fetches=LONG, n_good=LONG
)


def stream_latest_competitor_price(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert the latest price for each competitor page into ``latest_prices``, regardless of arrival order."""
    job = StreamJob(
        spark, inputs, output, "latest_prices", files_per_batch, state_partitions
    )
    latest_prices = get_last_per_key(
        get_price_observations(job.log("rival_pages")), ["url"], *FETCH_ORDER
    )
    return job.keep_up_to_date(latest_prices, "latest_prices", ["url"])


def stream_undercut_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append to ``undercut_alerts`` whenever an incoming search page prices a SKU below the shop's list price.

    Each fetch is evaluated once, on first arrival, so duplicates never alert, even if the price list has changed.
    The state holds the ranges of processed ids, using at most one bit per fetch.
    """
    job = StreamJob(
        spark, inputs, output, "undercut_alerts", files_per_batch, state_partitions
    )
    sites = job.tables.sites()
    price_entries = materialize(
        get_latest_price_entries(
            job.tables.read("price_list").drop("brand", "description")
        )
    )
    hot_keys = find_hot_keys(
        job.preview("rival_pages").select(sites.searched_for("url")), ["search_term"]
    )
    fetches = job.without_copies(
        get_priced_search_fetches(job.log("rival_pages"), sites), "rival_pages"
    )
    searches = fetches.select(
        *FETCH_ORDER, "logged_site", sites.searched_for("url"), "price"
    )
    price = col("price")
    alerts = (
        skew_join(searches, price_entries, ["search_term"], hot=hot_keys)
        .where(price < col("list_price").cast("double"))
        .select(
            "fetch_id",
            "oemsku",
            col("logged_site").alias("site"),
            "fetched_at",
            price,
            "list_price",
            coalesce(price < col("unit_cost").cast("double"), lit(False)).alias(
                "below_cost"
            ),
        )
    )
    return job.append_to(alerts, "undercut_alerts")


def stream_sku_match(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    site: str = ITEM_SITE,
) -> DataFrame:
    """Upsert into ``sku_matches`` the items listed in a SKU's search results whose item page confirms that SKU.

    Listings and confirmations share the key (SKU, item URL), so a single stateful aggregation holds
    whichever arrives first and emits the match in the micro-batch that contains the other.
    """
    job = StreamJob(
        spark, inputs, output, "sku_matches", files_per_batch, state_partitions
    )
    search_template = job.tables.sites().named(site).search
    skus = materialize(
        get_distinct_skus(job.tables.read("price_list")).select(
            col("oemsku").alias("query_sku")
        )
    )

    def build_match_event(sku: Column, url: Column, is_listing: bool) -> Column:
        return struct(
            sku.alias("query_sku"),
            url.alias("url"),
            lit(is_listing).alias("is_listing"),
        )

    result_links = when(search_template.matches("url"), col("result_links")).otherwise(
        array()
    )
    listings = transform(
        result_links,
        lambda item_url: build_match_event(
            search_template.value("url"), item_url, True
        ),
    )
    confirmations = transform(
        array_compact(array(*IDENTIFIER_COLUMNS)),
        lambda sku: build_match_event(sku, col("url"), False),
    )
    is_listing = col("is_listing")
    fetched_at = col("fetched_at")
    matches = (
        job.log("rival_pages")
        .good_fetches("result_links", *IDENTIFIER_COLUMNS)
        .select(fetched_at, inline(concat(listings, confirmations)))
        .groupBy(*PAIR_KEY)
        .agg(
            F.min(when(is_listing, fetched_at)).alias("listed_at"),
            F.min(when(~is_listing, fetched_at)).alias("confirmed_at"),
        )
        .where("listed_at is not null and confirmed_at is not null")
    )
    return job.keep_up_to_date(matches.join(skus, "query_sku"), "sku_matches", PAIR_KEY)


def _deduplicate_fetches(job: StreamJob) -> DataFrame:
    """Return deduplicated fetches without page content. Late duplicates are detected from the ranges of seen ids."""
    fetches = job.read("rival_pages").select(
        "fetch_id", "site", "fetched_at", "status", is_successful_fetch().alias("good")
    )
    return job.without_copies(fetches, "rival_pages")


def stream_fetch_health(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert hourly counts of successful, throttled and failed fetches per competitor into ``fetch_health``."""
    job = StreamJob(
        spark, inputs, output, "fetch_health", files_per_batch, state_partitions
    )
    hourly_counts = (
        _deduplicate_fetches(job)
        .groupBy("site", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("n_fetches"),
            count_if("good").alias("n_good"),
            count_if(is_throttled()).alias("n_throttled"),
            count_if(is_server_error()).alias("n_server_errors"),
            count_if(col("status").isNull()).alias("n_no_answer"),
        )
    )
    return job.keep_up_to_date(hourly_counts, "fetch_health", ["site", "hour_start"])


def sessionize_slots(slots: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each site's time slots into crawl runs, starting a new run after any gap over ``max_gap_seconds``."""
    site_window = Window.partitionBy("site").orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(site_window)
    )
    return (
        slots.withColumn("after_pause", gap_micros > max_gap_seconds * 1_000_000)
        .withColumn("run_no", count_if("after_pause").over(site_window))
        .groupBy("site", "run_no")
        .agg(
            F.min("started_at"), F.max("ended_at"), F.sum("n_fetches"), F.sum("n_good")
        )
        .drop("run_no")
        .toDF(*CRAWL_RUN_SCHEMA.names)
    )


def stream_crawl_runs(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each competitor's fetches into ``crawl_runs``; a gap longer than ``pause_minutes`` ends a run.

    Fetches are pre-aggregated into time slots of that length, so a slot never spans two runs. This
    spreads a busy site over many keys and still lets a late fetch merge two runs. Each micro-batch upserts
    only its changed slots into ``crawl_slots``; the runs are overwritten once the stream has caught up.
    """
    job = StreamJob(
        spark, inputs, output, "crawl_runs", files_per_batch, state_partitions
    )
    max_gap_seconds = 60 * pause_minutes
    slots = (
        _deduplicate_fetches(job)
        .groupBy("site", period_index("fetched_at", max_gap_seconds).alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_fetches"),
            count_if("good").alias("n_good"),
        )
    )
    all_slots = job.keep_up_to_date(slots, "crawl_slots", ["site", "slot"])
    return write_table(
        sessionize_slots(all_slots, max_gap_seconds), f"{job.output}/crawl_runs"
    )
