"""Approximate statistics for the competitor log, using sketches whose size is independent of the log size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from pricelens.functions.times import utc_day
from pricelens.operators.sketches import find_frequent_values
from pricelens.sources.fetch_log import PRICE_SELECTORS, is_successful_fetch, page_price
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def approx_distinct_urls(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct URLs fetched from each competitor, per day and overall (null day).

    Writes HyperLogLog sketches per site and day to ``url_sketches``. All estimates are derived from that table.
    """
    url_hash = xxhash64("url")
    sketch_inputs = {
        "urls": url_hash,
        "good_urls": when(is_successful_fetch(), url_hash),
    }
    by_site_day = (
        Tables(spark, inputs)
        .read("rival_pages")
        .groupBy("site", utc_day("fetched_at").alias("fetch_day"))
    )
    sketches = write_table(
        by_site_day.agg(
            *(
                hll_sketch_agg(value, _SKETCH_SIZE_LOG2).alias(name)
                for name, value in sketch_inputs.items()
            )
        ),
        f"{resolve_output_folder(spark, output)}/url_sketches",
    )
    return sketches.groupingSets(
        [["site", "fetch_day"], ["site"]], "site", "fetch_day"
    ).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
            for name in sketch_inputs
        )
    )


def approx_price_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate price percentiles from each competitor's current pages."""
    pages = Tables(spark, inputs).rival_log().current_pages(*PRICE_SELECTORS)
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], _RANK_ACCURACY
    )
    percentile_prices = explode(
        map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    ).alias("percent_point", "price")
    return (
        pages.select("site", page_price().alias("price"))
        .where("price > 0")
        .groupBy("site")
        .agg(count("*").alias("n_prices"), quantiles.alias("quantiles"))
        .select("site", "n_prices", percentile_prices)
        .select("site", "percent_point", "n_prices", "price")
    )


def frequent_urls(
    spark: SparkSession, inputs: Inputs, *, one_in: int = 1000
) -> DataFrame:
    """Find URLs that account for at least ``1 / one_in`` of the competitor log rows, without counting every URL."""
    return find_frequent_values(
        Tables(spark, inputs).read("rival_pages"), "url", one_in
    )
