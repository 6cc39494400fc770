"""Profile-driven field extraction and extraction quality monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date

from pricelens.functions.text import printed_number, strip
from pricelens.functions.times import utc_day
from pricelens.profiles import InvalidProfileError
from pricelens.sources.fetch_log import PRICE_SELECTORS, page_price
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables


def site_profile_extraction(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Extract every text field of a profile from every current competitor page, one row per value.

    Supporting another shop requires only the ``rival_profile`` input, which is validated before anything is
    written. Writes ``page_fields``, partitioned by site.
    """
    log = Tables(spark, inputs).rival_log()
    text_fields = [name for name, selector in log.profile.items() if selector.is_text]
    if not text_fields:
        raise InvalidProfileError("the profile has no text field to extract")
    field_values = (
        log.current_pages(*text_fields)
        .unpivot(["url", "site", "fetch_id"], text_fields, "field", "printed")
        .select(
            "url", "field", strip("printed").alias("field_value"), "site", "fetch_id"
        )
        .where("field_value != ''")
    )
    return write_table(
        field_values, f"{resolve_output_folder(spark, output)}/page_fields", ["site"]
    )


def misread_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find and correct prices on current competitor pages that are misparsed by keeping only digits and dots.

    A decimal comma inflates a price by a factor of 100, and an abbreviation such as ``ea.`` makes it unparseable.
    """
    pages = Tables(spark, inputs).rival_log().current_pages(*PRICE_SELECTORS)
    raw_price = coalesce(*PRICE_SELECTORS)
    parsed_price = col("read_as")
    corrected_price = col("corrected_price")
    return pages.select(
        "url",
        "site",
        strip(raw_price).alias("printed"),
        page_price().alias("read_as"),
        printed_number(raw_price).alias("corrected_price"),
    ).where(corrected_price.isNotNull() & ~corrected_price.eqNullSafe(parsed_price))


def price_extraction_drift(
    spark: SparkSession, inputs: Inputs, *, baseline_days: int = 7
) -> DataFrame:
    """Flag days when a competitor's price extraction rate is below half its rate over the preceding ``baseline_days``."""
    fetches = Tables(spark, inputs).rival_log().good_fetches(*PRICE_SELECTORS)
    daily_counts = (
        fetches.select(
            "site",
            utc_day("fetched_at").alias("fetch_day"),
            "fetch_id",
            page_price().alias("price"),
        )
        .distinct()
        .groupBy("site", "fetch_day")
        .agg(count("*").alias("n_pages"), count("price").alias("n_priced"))
    )
    baseline_window = (
        Window.partitionBy("site")
        .orderBy(unix_date("fetch_day"))
        .rangeBetween(-baseline_days, -1)
    )
    extraction_rates = {
        "priced_share": col("n_priced") / col("n_pages"),
        "baseline_share": F.sum("n_priced").over(baseline_window)
        / F.sum("n_pages").over(baseline_window),
    }
    has_drift = col("priced_share") * 2 < col("baseline_share")
    return daily_counts.withColumns(extraction_rates).withColumn(
        "drift", coalesce(has_drift, lit(False))
    )
