"""Batched product detail scrape. Batches are committed one at a time, so an interruption loses at most one batch."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from pricelens.operators.counting import (
    category_counts,
    with_row_numbers,
    ensure_total_row,
)
from pricelens.operators.errors import write_errors
from pricelens.operators.fingerprints import fingerprint
from pricelens.operators.picking import get_first_per_key
from pricelens.plans.catalogue.details import scrape_details
from pricelens.profiles import profile_digest
from pricelens.schemas import CATALOGUE_SCHEMA, CATEGORY_COLUMNS, LONG, TEXT, schema
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.page_index import PageIndex
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_count_report
from pricelens.sources.stores import AppendStore, SnapshotStore
from pricelens.sources.tables import Inputs, Tables

BATCH_PLAN_SCHEMA = StructType([*CATALOGUE_SCHEMA, StructField("batch_no", LONG)])
BATCH_REPORT_SCHEMA = schema(
    batch_no=LONG, category_name=TEXT, sub_category=TEXT, n_rows=LONG, n_appended=LONG
)
_DEFAULT_BATCHES = 4


def assign_batches(
    rows: DataFrame, order: str, batch_size: int | None, n_batches: int
) -> DataFrame:
    """Add a 1-based ``batch_no``, ordered by the ``order`` column. Without ``batch_size``, use up to ``n_batches``."""
    if batch_size is not None and batch_size < 1:
        raise ValueError("a batch has at least one URL")
    batch_size = batch_size or max(ceil(rows.count() / n_batches), 1)
    return with_row_numbers(rows, order, "batch_no").withColumn(
        "batch_no", F.ceil(col("batch_no") / batch_size)
    )


def plan_batches(
    catalogue: DataFrame, products: DataFrame, batch_size: int | None
) -> DataFrame:
    """Return the first catalogue row for each pending URL, with a 1-based ``batch_no`` in catalogue order."""
    listings = get_first_per_key(catalogue.dropna(subset=["url"]), ["url"], "line_no")
    pending = materialize(
        listings.join(products.select("url").distinct(), "url", "left_anti")
    )
    return assign_batches(pending, "line_no", batch_size, _DEFAULT_BATCHES).select(
        BATCH_PLAN_SCHEMA.names
    )


def update_store_counts(
    previous_counts: DataFrame | None, batch: DataFrame
) -> DataFrame:
    """Incrementally update a store's counts with one batch. The initial batch does not count towards ``n_appended``."""
    counts = [
        category_counts(batch).withColumn(
            "n_appended", col("n_rows") * int(previous_counts is not None)
        )
    ]
    counts += (
        []
        if previous_counts is None
        else [
            previous_counts.select(
                *CATEGORY_COLUMNS, "n_rows", lit(0).alias("n_appended")
            )
        ]
    )
    return ensure_total_row(reduce(DataFrame.unionByName, counts))


def detail_scrape_saved_batches(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    batch_size: int | None = None,
) -> DataFrame:
    """Extract pending products in batches, committing and reporting each batch before parsing the next.

    The batch assignments (four batches by default) are persisted in ``batch_plan``. A restart resumes from the first
    batch missing from ``batched_products``. If the catalogue, fetch log or profile has changed, the existing plan is
    completed and a new one continues its numbering. Each batch reads only its own pages, so smaller batches do not
    increase the amount of HTML read. Returns ``batch_reports``, the store's counts at the start and after each batch.
    Also writes ``reports/products``, and each batch's errors to ``batch_errors``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    catalogue = tables.read("catalogue_rows")
    log = tables.shop_log()
    store = tables.continued_in("product_rows", f"{output}/batched_products")
    reports = AppendStore(spark, f"{output}/batch_reports", BATCH_REPORT_SCHEMA)
    plans = SnapshotStore(spark, f"{output}/batch_plan", BATCH_PLAN_SCHEMA)
    if plans.exists():
        _process_pending_batches(plans.read(), log, store, reports, output)
    if plans.label() != (
        input_fingerprint := fingerprint(
            [catalogue, log.rows.select("fetch_id")], profile_digest(log.profile)
        )
    ):
        offset_batch_no = col("batch_no") + (len(store.numbers()) - 1)
        plan = plan_batches(catalogue, store.read(), batch_size).withColumn(
            "batch_no", offset_batch_no
        )
        _process_pending_batches(
            plans.publish(plan, ["batch_no"], label=input_fingerprint),
            log,
            store,
            reports,
            output,
        )
    return reports.read()


def _process_pending_batches(
    plan: DataFrame,
    log: FetchLog,
    store: AppendStore,
    reports: AppendStore,
    output: str,
) -> None:
    """Commit and report the remaining batches. In both stores, batch 0 holds the initial state."""
    n_committed = len(store.numbers())
    n_reported = len(reports.numbers())
    last_batch_no = plan.agg(F.max("batch_no")).first()[0] or n_committed - 1
    page_index = (
        PageIndex(log.for_url_states(), plan.where(col("batch_no") >= n_committed))
        if n_committed <= last_batch_no
        else None
    )
    report = reports.read_batch(reports.last_number()) if n_reported else None
    for batch_no in range(n_reported, last_batch_no + 1):
        if batch_no >= n_committed:
            records, errors = scrape_details(
                plan.where(col("batch_no") == batch_no), page_index.log_of(batch_no)
            )
            write_errors(f"{output}/batch_errors/batch_no={batch_no}", errors)
            store.append(records)
        counts = update_store_counts(report, store.read_batch(store.last_number()))
        write_count_report(counts, f"{output}/reports/products")
        report = reports.append(counts.withColumn("batch_no", lit(batch_no).cast(LONG)))
