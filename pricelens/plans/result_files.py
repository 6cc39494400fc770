"""Export the main results as CSV files for spreadsheets and other downstream tools."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, transform

from pricelens.actions import run_concurrently
from pricelens.plans.current_rows import get_distinct_skus
from pricelens.plans.matching.hits import (
    MATCHED_SCHEMA,
    UNMATCHED_SCHEMA,
    SkuSearch,
    classify_hits,
)
from pricelens.schemas import LOOKUP_SCHEMA, PRODUCT_SCHEMA
from pricelens.sources.csv_tables import read_records
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_csv
from pricelens.sources.sites import ITEM_SITE
from pricelens.sources.tables import Inputs, Tables

# CSV header for each export.
HEADERS = {
    "products": (
        "Category Name",
        "Product Category",
        "Product Name",
        "Product Number",
        "MSRP Price",
        "Our Price",
        "Your Price",
        "Stock Status",
        "URL",
    ),
    "lookups": ("Product Number", "New Price", "URL"),
    "matched": ("Product Name", "Omesku ID", "Price", "URL"),
    "unmatched": ("Omesku ID", "Part Number", "SKU", "URL"),
}


def result_csv_export(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = ITEM_SITE,
) -> DataFrame:
    """Export products, price lookups, and matched and unmatched search hits as CSV.

    Overwrites ``products.csv``, ``lookups.csv``, ``matched.csv`` and ``unmatched.csv``, and returns all records
    read back from them. The first two can be passed to other jobs as ``product_rows`` and ``lookup_rows``.
    """
    tables, output = Tables(spark, inputs), resolve_output_folder(spark, output)
    skus = get_distinct_skus(tables.read("price_list"))
    competitor = tables.sites().named(site)
    classified_hits = materialize(
        classify_hits(
            SkuSearch(skus, tables.rival_log(), competitor, "item_title", "item_price")
        )
    )
    results = {
        "products": tables.read_or_empty("product_rows").select(PRODUCT_SCHEMA.names),
        "lookups": tables.read_or_empty("lookup_rows").select(LOOKUP_SCHEMA.names),
        "matched": classified_hits.where("matched").select(MATCHED_SCHEMA.names),
        "unmatched": classified_hits.where("not matched").select(
            UNMATCHED_SCHEMA.names
        ),
    }

    def export_result(name: str) -> DataFrame:
        write_csv(results[name].toDF(*HEADERS[name]), f"{output}/{name}.csv")
        _, records = read_records(spark, f"{output}/{name}.csv")
        cells = transform("cells", lambda cell: coalesce(cell, lit("")))
        return records.select(lit(name).alias("export_name"), cells.alias("cells"))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(export_result, name) for name in results)),
    )
