"""Remove products discontinued on every storefront from the price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    max_by,
    struct,
    when,
)

from pricelens.functions.urls import host, product_number
from pricelens.operators.errors import write_errors
from pricelens.operators.joins import skew_join
from pricelens.schemas import FETCH_ORDER, PRODUCT_FIELDS
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.tables import Inputs, Tables

GONE_STATUS = 404


def count_discontinued_storefronts(log: FetchLog) -> DataFrame:
    """Count, per product ``number``, the storefronts with a known state and those whose latest state is "gone".

    A fetch is "gone" if it returned HTTP 404, and "live" if it succeeded with at least one product field. Returns
    ``n_storefronts`` and ``n_gone``. If they are equal, ``gone_since`` is the time of the first "gone" after the last "live".
    """
    is_gone = col("is_gone")
    fetch_order = struct(*FETCH_ORDER)
    observations = materialize(
        log.with_urls(product_number("url") != "")
        .fetches(*PRODUCT_FIELDS)
        .withColumn("is_gone", col("status").eqNullSafe(GONE_STATUS))
        .where(is_gone | (col("good") & coalesce(*PRODUCT_FIELDS).isNotNull()))
        .select(
            product_number("url").alias("number"),
            host("url").alias("host"),
            *FETCH_ORDER,
            is_gone,
        )
    )
    storefront_counts = materialize(
        observations.groupBy("number", "host")
        .agg(
            max_by(is_gone, fetch_order).alias("is_gone"),
            F.max(when(~is_gone, fetch_order)).alias("live"),
        )
        .groupBy("number")
        .agg(
            count("*").alias("n_storefronts"),
            count_if(is_gone).alias("n_gone"),
            F.max("live").alias("live"),
        )
    )
    discontinued_since = (
        skew_join(
            observations.where(is_gone),
            storefront_counts.where("n_gone = n_storefronts"),
            ["number"],
        )
        .where(isnull("live") | (fetch_order > col("live")))
        .groupBy("number")
        .agg(F.min("fetched_at").alias("gone_since"))
    )
    return storefront_counts.drop("live").join(discontinued_since, "number", "left")


def price_list_without_discontinued(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Flag price-list lines whose product is discontinued on every storefront, and write the list without them.

    ``current_price_list.csv`` contains the active and unknown lines, and can be passed to the comparison jobs as
    ``price_list``. Discontinued lines are written to ``discontinued_lines.csv``, and parse errors to ``errors``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    sheet = tables.sheet("price_list", required=["oemsku"])
    n_storefronts = col("n_storefronts")
    state = when(n_storefronts == 0, "unknown").when(
        col("n_gone") == n_storefronts, "discontinued"
    )
    classified_lines = materialize(
        skew_join(
            sheet.rows,
            count_discontinued_storefronts(tables.shop_log()).withColumnRenamed(
                "number", "oemsku"
            ),
            ["oemsku"],
            "left",
        )
        .fillna(0, ["n_storefronts", "n_gone"])
        .select(
            *sheet.rows.columns,
            n_storefronts,
            "n_gone",
            state.otherwise("active").alias("state"),
            "gone_since",
        )
    )
    current_lines = classified_lines.where("state != 'discontinued'").select(
        sheet.rows.columns
    )
    sheet.hand_back(current_lines, f"{output}/current_price_list.csv")
    sheet.hand_back(
        classified_lines.where("state = 'discontinued'"),
        f"{output}/discontinued_lines.csv",
    )
    write_errors(f"{output}/errors", sheet.errors)
    return sheet.without_cells(classified_lines)
