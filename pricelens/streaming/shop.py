"""Streaming jobs over the shop's own pages and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from pricelens.functions.places import links
from pricelens.functions.text import is_available
from pricelens.functions.urls import product_number
from pricelens.operators.counting import category_counts, ensure_total_row
from pricelens.operators.errors import ERROR, build_error_records
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.catalogue.details import get_pending_listings
from pricelens.plans.crawl.links import is_internal
from pricelens.schemas import (
    FETCH_ORDER,
    LISTING_COLUMNS,
    LONG,
    PRODUCT_FIELDS,
    TABLE_SCHEMAS,
)
from pricelens.sources.scratch import IterationState, materialize
from pricelens.sources.sinks import write_count_report
from pricelens.sources.stores import AppendStore, SnapshotStore, UpsertStore
from pricelens.sources.tables import UPSERT_KEYS, Inputs
from pricelens.streaming.runner import StreamJob

STREAMED_PRODUCT_SCHEMA = StructType(
    [*TABLE_SCHEMAS["product_rows"], StructField("fetch_id", LONG)]
)


def stream_listing_products(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append the product links of every successful fetch to ``listing_products`` as pages arrive.

    Redelivered fetches are deduplicated by tracking ranges of seen IDs, using at most one bit of state per fetch.
    """
    job = StreamJob(
        spark, inputs, output, "listing_products", files_per_batch, state_partitions
    )
    fetches = (
        job.log("shop_pages")
        .good_fetches("product_links")
        .withColumn("product_links", links("product_links"))
    )
    products = (
        job.without_copies(fetches.where(array_size("product_links") > 0), "shop_pages")
        .select(
            "fetch_id",
            "url",
            "fetched_at",
            posexplode("product_links").alias("index", "link"),
        )
        .select(
            "fetch_id",
            (col("index") + 1).cast("bigint").alias("link_no"),
            col("url").alias("page_url"),
            "fetched_at",
            col("link.name").alias("product_name"),
            col("link.target").alias("url"),
        )
    )
    return job.append_to(products, "listing_products")


def stream_product_resume(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a record for each catalogue URL missing from the product store as its page arrives.

    The ``products`` store is seeded from ``product_rows`` and is the only state: each micro-batch is
    deduplicated against it, so replays are idempotent. Returns the records added by streaming runs.
    Failed logins are written to ``failed_logins``. The catalogue is read once at startup; if it is
    also growing, use ``stream_catalogue_details``.
    """
    job = StreamJob(spark, inputs, output, "product_resume", files_per_batch)
    store = AppendStore(
        spark,
        job.tables.continued_in("product_rows", f"{job.output}/products").path,
        STREAMED_PRODUCT_SCHEMA,
    )
    failed_logins = AppendStore(spark, f"{job.output}/failed_logins", ERROR)
    # Scan the existing store once up front, so each micro-batch reads only the records appended since.
    high_water_mark = store.last_number()
    pending = materialize(
        get_pending_listings(job.tables.read("catalogue_rows"), store.read())
    )
    # Cache partitioned and sorted by the join key, so each micro-batch shuffles only its own pages.
    pending = (
        pending.repartition(job.partitions, "url").sortWithinPartitions("url").persist()
    )

    def append_batch(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            pages = get_last_per_key(
                batch.where("good").select("url", *FETCH_ORDER, *PRODUCT_FIELDS),
                ["url"],
                *FETCH_ORDER,
            )
            records = pages.join(pending, "url").withColumn(
                "product_number", product_number("url")
            )
            store.append_missing(records, ["url"], high_water_mark)
            errors = build_error_records(
                batch, "detail", "url", when(col("login_failed"), "login_failed")
            )
            failed_logins.append_missing(errors.distinct(), ["key"])
        finally:
            batch.unpersist()

    try:
        job.catch_up(
            job.log("shop_pages")
            .fetches(*PRODUCT_FIELDS)
            .writeStream.foreachBatch(append_batch)
        )
    finally:
        pending.unpersist()
    appended = store.read().dropna(subset=["fetch_id"])
    return appended.select(
        "url", *LISTING_COLUMNS, "product_number", "fetch_id", *PRODUCT_FIELDS
    )


def stream_catalogue_details(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Build product records from streams of catalogue rows and product pages that may arrive in any order.

    The two streams are joined on URL. Unlike Spark's built-in stream-stream join, which buffers every row of both sides,
    the state holds only each URL's first catalogue line and latest successfully fetched page. A record is upserted in the
    first micro-batch where both sides are present, and again when either is superseded. The ``streamed_products`` store
    is seeded from ``product_rows``; the seed rows are never updated, and batch jobs accept the store as their
    ``product_rows`` input. Returns the records added to it. Failed logins are written to ``failed_logins``.
    """
    job = StreamJob(
        spark, inputs, output, "catalogue_details", files_per_batch, state_partitions
    )
    store = UpsertStore(
        spark,
        f"{job.output}/streamed_products",
        STREAMED_PRODUCT_SCHEMA,
        UPSERT_KEYS["product_rows"],
    )
    failed_logins = AppendStore(spark, f"{job.output}/failed_logins", ERROR)
    null_long = lit(None).cast(LONG)
    if not store.exists():
        store.upsert(
            job.tables.read_or_empty("product_rows").withColumn("fetch_id", null_long)
        )
    seed_urls = materialize(
        store.read().dropna(subset=["line_no"]).select("url").distinct()
    )
    # Cache partitioned by the join key, so each micro-batch shuffles only its own records.
    seed_urls = seed_urls.repartition(job.partitions, "url").persist()

    page = when(col("good"), struct(*FETCH_ORDER, *PRODUCT_FIELDS)).alias("page")
    fetches = (
        job.log("shop_pages").fetches(*PRODUCT_FIELDS).where("good or login_failed")
    )
    lines = (
        job.read("catalogue_rows")
        .dropna(subset=["url"])
        .select("url", struct("line_no", *LISTING_COLUMNS).alias("line"))
    )
    state_by_url = (
        lines.unionByName(
            fetches.select("url", page, "login_failed"), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(
            F.min("line").alias("line"),
            F.max("page").alias("page"),
            bool_or("login_failed").alias("login_failed"),
        )
    )
    batch_state = IterationState()

    def upsert_batch(batch: DataFrame, _: int) -> None:
        updates = batch_state.replace(batch)
        matched = updates.where("line is not null and page is not null").join(
            seed_urls, "url", "left_anti"
        )
        records = matched.select(
            "url", "line.*", "page.*", product_number("url").alias("product_number")
        )
        store.upsert(records.withColumn("line_no", null_long))
        errors = build_error_records(
            updates.where("login_failed"), "detail", "url", lit("login_failed")
        )
        failed_logins.append_missing(errors, ["key"])

    try:
        job.catch_up(
            state_by_url.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
    finally:
        seed_urls.unpersist()
    return (
        store.read()
        .where("line_no is null")
        .select("url", *LISTING_COLUMNS, "product_number", "fetch_id", *PRODUCT_FIELDS)
    )


def stream_insights_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain running product counts per sub-category as rows are appended to the product store.

    Each micro-batch overwrites the ``product_counts`` table and the ``reports/products`` text report.
    """
    job = StreamJob(
        spark, inputs, output, "insights_report", files_per_batch, state_partitions
    )
    counts = category_counts(
        job.read("product_rows"), n_available=is_available("stock_status")
    )
    store = SnapshotStore(spark, f"{job.output}/product_counts", counts.schema)

    def publish_snapshot(totals: DataFrame, _: int) -> None:
        write_count_report(
            store.publish(ensure_total_row(totals)), f"{job.output}/reports/products"
        )

    job.catch_up(
        counts.writeStream.outputMode("complete").foreachBatch(publish_snapshot)
    )
    return ensure_total_row(store.read())


def stream_link_frontier(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain ``link_frontier``, which lists every same-host link target and whether it has been fetched.

    A fetch that arrives before any link to its URL is held in state until such a link arrives.
    """
    job = StreamJob(
        spark, inputs, output, "link_frontier", files_per_batch, state_partitions
    )
    fetches = (
        job.log("shop_pages")
        .good_fetches("all_links")
        .withColumnRenamed("url", "source")
    )
    # Append a null target as a sentinel for the fetch of the page itself.
    target = explode(array_append("all_links", lit(None).cast("string")))
    is_link = col("target").isNotNull()
    first_link = col("first")
    frontier = (
        fetches.withColumn("target", target)
        .where(~is_link | is_internal())
        .groupBy(coalesce("target", "source").alias("url"))
        .agg(
            F.min(when(is_link, struct(*FETCH_ORDER, "source"))).alias("first"),
            bool_or(~is_link).alias("done"),
        )
        .where(first_link.isNotNull())
        .select(
            "url",
            first_link["fetched_at"].alias("discovered_at"),
            first_link["source"].alias("source_url"),
            "done",
        )
    )
    return job.keep_up_to_date(frontier, "link_frontier", ["url"])
