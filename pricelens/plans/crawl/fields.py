"""Parse each page once into an incrementally loaded table of extracted fields for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnotnull, lit, when

from pricelens.actions import run_concurrently
from pricelens.schemas import PRODUCT_FIELDS, TEXT
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.page_fields import PageFieldStore
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.tables import Inputs, Tables

RIVAL_FIELDS = (
    "tag_price",
    "lookup_price",
    "item_title",
    "item_price",
    "part_no",
    "sku_id",
)
# Output fields for each log: its text fields and the field that holds its product links.
_FIELDS_BY_LOG = {
    "shop": (PRODUCT_FIELDS, "product_links"),
    "rival": (RIVAL_FIELDS, "result_links"),
}


def page_field_store(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    loads: int = 2,
    buckets: int | None = None,
) -> DataFrame:
    """Parse each fetch in both logs once and store its fields, so downstream jobs can run without the HTML.

    Fetches missing from ``stored_fields`` are appended in ``loads`` batches, using every selector in the profiles.
    Pass that folder to other jobs as the ``page_fields`` input. ``buckets`` defaults to the shuffle partition count
    and is fixed by the first load, so choose it for the table's eventual size. Returns each stored fetch with its
    main fields and a flag indicating whether it is its URL's current page.
    """
    tables = Tables(spark, inputs)
    path = f"{resolve_output_folder(spark, output)}/stored_fields"
    buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if buckets is None
        else buckets
    )

    def ingest_log(log_name: str) -> DataFrame:
        log = tables.raw_log(f"{log_name}_pages")
        store = PageFieldStore(spark, path, f"{log_name}_pages", log.profile)
        store.extend(log, loads, buckets)
        return _extract_main_fields(log_name, store.log())

    return DataFrame.union(
        *run_concurrently(
            spark, *(partial(ingest_log, log_name) for log_name in _FIELDS_BY_LOG)
        )
    )


def _extract_main_fields(log_name: str, log: FetchLog) -> DataFrame:
    (text_fields, link_field), is_successful = _FIELDS_BY_LOG[log_name], col("good")
    text_fields = [name for name in text_fields if name in log.profile]
    if link_field not in log.profile:
        targets = array()
    else:
        targets = (
            array_compact(col(link_field)["target"])
            if log.profile[link_field].read == "anchors"
            else col(link_field)
        )
    field_exprs = {name: when(is_successful, col(name)) for name in text_fields}
    current_fetches = log.current_pages().select(
        "fetch_id", lit(True).alias("is_current")
    )
    return log.rows.join(current_fetches, "fetch_id", "left").select(
        lit(log_name).alias("log_name"),
        "fetch_id",
        "url",
        "fetched_at",
        "status",
        is_successful,
        isnotnull("is_current").alias("is_current"),
        *(
            field_exprs.get(name, lit(None)).cast(TEXT).alias(name)
            for name in (*PRODUCT_FIELDS, *RIVAL_FIELDS)
        ),
        when(is_successful, targets)
        .otherwise(array())
        .cast("array<string>")
        .alias("link_targets"),
    )
