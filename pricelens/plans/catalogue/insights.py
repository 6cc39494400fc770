"""Reports on the catalogue and the product store by category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    when,
)

from pricelens.actions import run_concurrently
from pricelens.functions.text import amount, is_available, positive_or_null
from pricelens.operators.counting import category_counts, ensure_total_row
from pricelens.plans.current_rows import get_latest_product_records
from pricelens.schemas import CATEGORY_COLUMNS
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_count_report
from pricelens.sources.tables import Inputs, Tables


def catalogue_insights_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count the rows of the catalogue and of the product store, in total and per sub-category.

    Writes the text reports ``reports/catalogue`` and ``reports/products``.
    """
    tables, output = Tables(spark, inputs), resolve_output_folder(spark, output)

    def write_report(source: str, df: DataFrame) -> DataFrame:
        counts = materialize(ensure_total_row(category_counts(df)))
        write_count_report(counts, f"{output}/reports/{source}")
        return counts.select(lit(source).alias("source"), "*")

    catalogue = tables.read("catalogue_rows")
    products = tables.read_or_empty("product_rows")
    reports = run_concurrently(
        spark,
        lambda: write_report("catalogue", catalogue),
        lambda: write_report("products", products),
    )
    return DataFrame.union(*reports)


def cross_listed_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find products that are listed under multiple category paths and are therefore counted more than once."""
    listings = (
        Tables(spark, inputs)
        .read("catalogue_rows")
        .dropna(subset=["url", *CATEGORY_COLUMNS])
    )
    category_path = concat_ws(" > ", *CATEGORY_COLUMNS)
    return (
        listings.groupBy("url")
        .agg(
            sort_array(collect_set(category_path)).alias("places"),
            min_by(category_path, "line_no").alias("first_place"),
            count("*").alias("n_lines"),
        )
        .where(array_size("places") > 1)
    )


def category_margin_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise availability, discount from MSRP and dealer margin by sub-category, category and overall.

    Each ratio is a ratio of sums over the products for which both prices are positive.
    """
    products = (
        Tables(spark, inputs)
        .read("product_rows")
        .drop("product_name", "product_number")
    )
    latest_records = get_latest_product_records(products).dropna(
        subset=list(CATEGORY_COLUMNS)
    )
    parsed_records = latest_records.withColumns(
        {
            name: positive_or_null(amount(name))
            for name in ("msrp_price", "our_price", "your_price")
        }
    )

    def ratio_of_sums(numerator: str, denominator: str) -> Column:
        has_both_prices = col(numerator).isNotNull() & col(denominator).isNotNull()
        return F.sum(when(has_both_prices, col(numerator))) / F.sum(
            when(has_both_prices, col(denominator))
        )

    return parsed_records.rollup(*CATEGORY_COLUMNS).agg(
        count("*").alias("n_products"),
        count_if(is_available("stock_status")).alias("n_available"),
        ratio_of_sums("our_price", "msrp_price").alias("retail_to_msrp"),
        ratio_of_sums("your_price", "our_price").alias("dealer_to_retail"),
    )
