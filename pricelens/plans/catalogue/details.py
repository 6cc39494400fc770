"""Product details: extract product records for catalogue URLs and resume interrupted runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from pricelens.actions import run_concurrently
from pricelens.functions.urls import product_number
from pricelens.operators.counting import category_counts, ensure_total_row
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.joins import get_pending_rows
from pricelens.operators.sketches import build_bloom_filter, filter_definitely_new
from pricelens.plans.current_rows import get_first_listings
from pricelens.schemas import CATEGORY_COLUMNS, PRODUCT_SCHEMA, PRODUCT_FIELDS
from pricelens.sources.fetch_log import FetchLog, missing_page_reason
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_count_report, write_table
from pricelens.sources.tables import Inputs, Tables


def get_pending_listings(catalogue: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first catalogue row for each URL that is not in ``products``."""
    return get_first_listings(catalogue).join(
        products.select("url").distinct(), "url", "left_anti"
    )


def scrape_details(work_list: DataFrame, log: FetchLog) -> tuple[DataFrame, DataFrame]:
    """Return the product records and errors for a work list with one catalogue row per URL.

    Every URL with a current page produces a record, even if the page contains none of the product fields.
    """
    work_list = materialize(work_list)
    url_states = materialize(
        work_list.join(
            log.focused_on(work_list).url_states(*PRODUCT_FIELDS), "url", "left"
        )
    )
    records = (
        url_states.where("has_page")
        .withColumn("product_number", product_number("url"))
        .select(PRODUCT_SCHEMA.names)
    )
    login_error = when(col("login_failed"), "login_failed")
    return records, build_error_records(
        url_states, "detail", "url", login_error, missing_page_reason()
    )


def product_detail_scrape(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Extract and append a record for every catalogue URL that is missing from the product store.

    The ``products`` store is seeded from ``product_rows``. New records are committed in ``batches``
    batches and returned, and a rerun appends only those still missing. Also writes
    ``errors`` and the count reports ``reports/catalogue`` and ``reports/products``.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    tables, output = Tables(spark, inputs), resolve_output_folder(spark, output)
    catalogue = tables.read("catalogue_rows")
    store = tables.continued_in("product_rows", f"{output}/products")

    records, errors = scrape_details(
        get_pending_listings(catalogue, store.read()), tables.shop_log()
    )
    batch_no = pmod(xxhash64("url"), lit(batches))
    null_url_errors = build_error_records(
        catalogue, "catalogue", "line_no", when(col("url").isNull(), "null_url")
    )
    appended_batches, *_ = run_concurrently(
        spark,
        lambda: [
            store.append(records.where(batch_no == batch)) for batch in range(batches)
        ],
        lambda: write_errors(f"{output}/errors", errors, null_url_errors),
        lambda: write_count_report(
            ensure_total_row(category_counts(catalogue)), f"{output}/reports/catalogue"
        ),
    )
    write_count_report(
        ensure_total_row(category_counts(store.read())), f"{output}/reports/products"
    )
    return reduce(DataFrame.union, appended_batches).select(PRODUCT_SCHEMA.names)


def pending_product_urls(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List the catalogue rows whose URL is not in the product store yet, for the fetcher.

    Writes ``pending_urls``.
    """
    tables = Tables(spark, inputs)
    pending = get_pending_rows(
        tables.read("catalogue_rows"), tables.read_or_empty("product_rows"), ["url"]
    )
    return write_table(pending, f"{resolve_output_folder(spark, output)}/pending_urls")


def approx_pending_urls(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List pending URLs using a Bloom filter of finished URLs that is small enough to distribute to fetchers.

    Writes the filter to ``finished_urls`` and checks URLs against it alone. Finished URLs are never
    listed; about 0.1% of pending URLs are missed because of false positives.
    """
    tables = Tables(spark, inputs)
    bloom_filter = build_bloom_filter(tables.read_or_empty("product_rows"), "url")
    saved_filter = write_table(
        bloom_filter, f"{resolve_output_folder(spark, output)}/finished_urls"
    )
    urls = (
        tables.read("catalogue_rows")
        .dropna(subset=["url"])
        .groupBy("url")
        .agg(F.min("line_no").alias("line_no"))
    )
    return filter_definitely_new(urls, "url", saved_filter)


def scrape_progress_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the URLs in each sub-category that are done, ready for extraction, or waiting to be fetched."""
    tables = Tables(spark, inputs)
    urls = (
        tables.read("catalogue_rows")
        .select(*CATEGORY_COLUMNS, "url")
        .dropna()
        .distinct()
    )
    stored_urls = tables.read_or_empty("product_rows").select(
        "url", lit(True).alias("done")
    )
    fetched_urls = (
        tables.shop_log().good_fetches().select("url", lit(False).alias("done"))
    )
    url_states = (
        stored_urls.union(fetched_urls)
        .groupBy("url")
        .agg(bool_or("done").alias("done"))
    )
    is_done = col("done")
    return (
        urls.join(url_states, "url", "left")
        .groupBy(*CATEGORY_COLUMNS)
        .agg(
            count("*").alias("n_urls"),
            count_if(is_done).alias("n_done"),
            count_if(~is_done).alias("n_ready"),
            count_if(is_done.isNull()).alias("n_waiting"),
        )
        .withColumn("done_share", col("n_done") / col("n_urls"))
    )
