"""Incremental scrape runs that append to one product store as the shop's catalogue grows."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from pricelens.actions import run_concurrently
from pricelens.functions.urls import product_number
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.picking import get_first_per_key
from pricelens.plans.catalogue.batches import update_store_counts, assign_batches
from pricelens.plans.catalogue.discovery import DISCOVERY_SELECTORS, Discovery
from pricelens.schemas import (
    LISTING_COLUMNS,
    PRODUCT_SCHEMA,
    PRODUCT_FIELDS,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema,
)
from pricelens.sources.fetch_log import missing_page_reason
from pricelens.sources.scratch import (
    IterationState,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from pricelens.sources.sinks import write_count_report, write_table
from pricelens.sources.stores import AppendStore
from pricelens.sources.tables import Inputs, Tables

RUN_PRODUCT_SCHEMA = StructType(
    [*TABLE_SCHEMAS["product_rows"], StructField("run_no", IntegerType())]
)
FINISHED_RUN_SCHEMA = schema(
    run_no=IntegerType(), cutoff=TIMESTAMP, finished_at=TIMESTAMP
)
_DEFAULT_BATCHES = 2
_REQUIRED_SELECTORS = (*DISCOVERY_SELECTORS, *PRODUCT_FIELDS)


def shop_scrape_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    cutoff: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Discover the current catalogue and append a record for each URL that is not yet in the product store.

    Only fetches before ``cutoff``, an ISO date or timestamp in UTC, are used. The log is parsed once for both links and
    product fields. The run overwrites ``catalogue.csv``, writes its ``errors``, and appends to ``products`` in
    batches, refreshing ``reports/products`` after each. The run is recorded in ``finished_runs`` as the final step, so
    a restart before that point reuses the same run number. Returns the records appended by this run.
    """
    tables, output, cutoff_ts = (
        Tables(spark, inputs),
        resolve_output_folder(spark, output),
        _parse_timestamp(cutoff),
    )
    log = (
        tables.shop_log()
        if cutoff_ts is None
        else tables.shop_log().where(col("fetched_at") < cutoff_ts)
    )
    store = AppendStore(
        spark,
        tables.continued_in("product_rows", f"{output}/products").path,
        RUN_PRODUCT_SCHEMA,
    )
    finished_runs = _open_finished_runs_store(spark, output)
    run_no = len(finished_runs.numbers()) + 1

    discovery = Discovery(log, _REQUIRED_SELECTORS)
    catalogue = discovery.write_catalogue(f"{output}/catalogue.csv")
    new_listings = get_first_per_key(catalogue, ["url"], *LISTING_COLUMNS).join(
        store.read().select("url").distinct(), "url", "left_anti"
    )
    fetch_results = materialize(
        new_listings.join(
            discovery.pages.select("url", "has_page", *PRODUCT_FIELDS), "url", "left"
        )
    )
    missing_page_errors = build_error_records(
        fetch_results, "detail", "url", missing_page_reason()
    )

    records = fetch_results.where("has_page").withColumns(
        {"product_number": product_number("url"), "run_no": lit(run_no)}
    )
    run_concurrently(
        spark,
        lambda: _append_in_batches(
            records, batch_size, store, f"{output}/reports/products"
        ),
        lambda: write_errors(
            f"{output}/errors/run_no={run_no}", *discovery.errors(), missing_page_errors
        ),
    )
    run_record = spark.range(1, numPartitions=1).select(
        lit(run_no), lit(cutoff_ts).cast(TIMESTAMP), current_timestamp()
    )
    finished_runs.append(run_record.toDF(*FINISHED_RUN_SCHEMA.names))
    return (
        store.read()
        .where(col("run_no") == run_no)
        .select("run_no", *PRODUCT_SCHEMA.names)
    )


def recurring_shop_scrape(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    cutoffs: str = "2025-03-17,2025-03-24",
    batch_size: int | None = None,
) -> DataFrame:
    """Backfill a schedule: run ``shop_scrape_run`` as of each of the ``cutoffs``, then once over the full log.

    Cutoffs that already have a finished run are skipped, so a restart resumes where the job stopped. Pages are
    parsed once and shared across runs; each run uses only the fetches before its cutoff. Returns the records
    appended by all runs, with their ``run_no``.
    """
    output = resolve_output_folder(spark, output)
    schedule = sorted(cutoffs.replace(",", " ").split(), key=_parse_timestamp)
    inputs = Tables(spark, inputs).with_parsed_log("shop_pages", *_REQUIRED_SELECTORS)
    for cutoff in schedule:
        if (
            _open_finished_runs_store(spark, output)
            .read()
            .where(col("cutoff") == _parse_timestamp(cutoff))
            .isEmpty()
        ):
            shop_scrape_run(spark, inputs, output, cutoff=cutoff, batch_size=batch_size)
    shop_scrape_run(spark, inputs, output, batch_size=batch_size)
    stored_products = AppendStore(
        spark, f"{output}/products", RUN_PRODUCT_SCHEMA
    ).read()
    return stored_products.dropna(subset=["run_no"]).select(
        "run_no", *PRODUCT_SCHEMA.names
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    if text is None:
        return None
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _open_finished_runs_store(spark: SparkSession, output: str) -> AppendStore:
    return AppendStore(spark, f"{output}/finished_runs", FINISHED_RUN_SCHEMA)


def _append_in_batches(
    records: DataFrame, batch_size: int | None, store: AppendStore, report_path: str
) -> None:
    records = assign_batches(records, "url", batch_size, _DEFAULT_BATCHES)
    batches = write_table(
        records, f"{create_scratch_folder(store.spark)}/batches", ["batch_no"]
    )
    state = IterationState()
    counts = state.replace(update_store_counts(None, store.read()))
    write_count_report(counts, report_path)
    for batch_no in range(1, (batches.agg(F.max("batch_no")).first()[0] or 0) + 1):
        counts = state.replace(
            update_store_counts(
                counts, store.append(batches.where(col("batch_no") == batch_no))
            )
        )
        write_count_report(counts, report_path)
