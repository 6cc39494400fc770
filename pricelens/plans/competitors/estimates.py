"""Estimation of missing competitor prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, explode, lit

from pricelens.operators.evaluation import is_held_out
from pricelens.operators.joins import skew_join
from pricelens.operators.medians import exact_medians
from pricelens.plans.competitors.offers import get_positive_offers
from pricelens.plans.current_rows import get_latest_price_entries
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables

# Pseudo-observations at the site's median ratio added to each brand, so a single misparsed price has no effect.
_PRIOR_PRICES = 2
# A price more than this factor above or below the list price is assumed to belong to a different product.
_MAX_PRICE_RATIO = 1000.0


def fit_price_ratios(prices: DataFrame) -> DataFrame:
    """Compute the median ``seen_price / list_price`` ratio (``level``) per site and brand, and per site (null brand).

    Medians are used because an incorrect search hit can be off by a large factor and would skew a mean.
    """
    ratios = prices.select(
        "site", "brand", (col("seen_price") / col("list_price")).alias("level")
    ).where(col("level").between(1 / _MAX_PRICE_RATIO, _MAX_PRICE_RATIO))
    site_medians = materialize(exact_medians(ratios, ["site"], "level", "level"))
    brand_ratios = ratios.dropna(subset=["brand"])
    priors = brand_ratios.select("site", "brand").distinct().join(site_medians, "site")
    priors = priors.withColumn("level", explode(array_repeat("level", _PRIOR_PRICES)))
    brand_medians = exact_medians(
        materialize(brand_ratios.unionByName(priors)),
        ["site", "brand"],
        "level",
        "level",
    )
    return brand_medians.unionByName(site_medians, allowMissingColumns=True)


def estimate_prices(df: DataFrame, price_ratios: DataFrame) -> DataFrame:
    """Add ``estimate``: the list price times the (site, brand) ratio, falling back to the site ratio and then to 1."""
    site_ratios = price_ratios.where("brand is null").select(
        "site", col("level").alias("site_level")
    )
    # Look up both ratios on the small set of distinct (site, brand) pairs, so the full input is joined only once.
    join_keys = ["site", "brand"]
    ratio_lookup = (
        df.select(join_keys)
        .distinct()
        .join(price_ratios, join_keys, "left")
        .join(site_ratios, "site", "left")
    )
    estimate = col("list_price") * coalesce("level", "site_level", lit(1.0))
    return skew_join(df, ratio_lookup, join_keys, nulls_match=True).select(
        *df.columns, estimate.alias("estimate")
    )


def _compute_median_errors(holdout: DataFrame) -> DataFrame:
    """Compute the median relative error of the estimate and of the list price as a baseline."""
    predictions = holdout.unpivot(
        "seen_price", ["estimate", "list_price"], "predictor", "guess"
    )
    errors = predictions.select(
        "predictor", (F.abs(col("guess") / col("seen_price") - 1)).alias("error")
    )
    return exact_medians(errors, ["predictor"], "error", "median_relative_error")


def competitor_price_estimate(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Fit each competitor's price ratio by brand and estimate its price for every SKU.

    A fifth of the SKUs is held out. Writes the model to ``price_levels`` and its holdout
    error to ``estimate_errors``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    sites = tables.sites()
    price_entries = get_latest_price_entries(
        tables.read("price_list").drop("description", "unit_cost")
    ).where("list_price > 0")
    prices = materialize(
        price_entries.select("*", sites.each_site())
        .join(
            get_positive_offers(tables.rival_log(), sites),
            ["site", "search_term"],
            "left",
        )
        .select(
            "oemsku",
            "site",
            is_held_out("line_no").alias("held_out"),
            col("price").alias("seen_price"),
            "brand",
            col("list_price").cast("double"),
        )
    )
    price_ratios = write_table(
        fit_price_ratios(prices.where("not held_out")), f"{output}/price_levels"
    )
    estimates = materialize(estimate_prices(prices, price_ratios))
    write_table(
        _compute_median_errors(estimates.where("held_out")), f"{output}/estimate_errors"
    )
    return estimates.drop("brand", "list_price")
