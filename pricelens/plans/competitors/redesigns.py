"""Recover prices after a competitor changes its markup.

A page that no longer matches a price selector usually still shows a price close to its previous one.
All candidate selectors are evaluated on such pages, and those that consistently agree with the
previous prices become the site's new price selectors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

from pricelens.functions import markup
from pricelens.functions.places import Step, elements
from pricelens.functions.text import amount, positive_or_null
from pricelens.operators.joins import skew_join
from pricelens.operators.picking import get_first_per_key, get_last_per_key
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import PRICE_SELECTORS, FetchLog, page_price
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables

# Attributes other than class that shops use to identify elements.
_SELECTOR_ATTRIBUTES = ("id", "itemprop")

_PAGE_COLUMNS = ("site", "url", "fetch_id", "fetched_at", "earlier_price")


def _candidate_selectors(start_tag: Column) -> Column:
    """Build the single-step selectors that match an element, each serialized as profile JSON."""
    tag = lower(regexp_extract(start_tag, r"<([^\s/>~]+)", 1)).alias("tag")

    def build_selector(*conditions: Column) -> Column:
        return to_json(
            struct(
                array(struct(tag, *conditions)).alias("path"),
                lit("all_text").alias("read"),
            )
        )

    def build_attribute_selector(name: str) -> Column:
        value = markup.get_attribute(start_tag, name)
        return when(
            value != "", build_selector(struct(value.alias(name)).alias("attributes"))
        )

    class_names = regexp_extract_all(
        coalesce(markup.get_attribute(start_tag, "class"), lit("")), lit(r"\S+"), 0
    )
    class_selectors = transform(
        class_names, lambda class_name: build_selector(class_name.alias("class_word"))
    )
    return concat(
        class_selectors,
        array_compact(
            array(
                *map(build_attribute_selector, _SELECTOR_ATTRIBUTES), build_selector()
            )
        ),
    )


def _is_price_missing() -> Column:
    return coalesce(*PRICE_SELECTORS).isNull()


def find_pages_without_price(log: FetchLog) -> DataFrame:
    """Return the current fetches that match no known price selector, with the last price seen at each URL."""
    sort_key = struct(*FETCH_ORDER)
    return (
        log.good_fetches(*PRICE_SELECTORS)
        .withColumns(
            {"price": positive_or_null(page_price()), "is_lost": _is_price_missing()}
        )
        .groupBy("url")
        .agg(
            max_by(struct("site", "fetch_id", "fetched_at", "is_lost"), sort_key).alias(
                "current"
            ),
            max_by("price", when(col("price").isNotNull(), sort_key)).alias(
                "earlier_price"
            ),
        )
        .select("url", "earlier_price", "current.*")
        .where("is_lost")
        .select(*_PAGE_COLUMNS)
    )


def extract_candidate_prices(pages: DataFrame, log: FetchLog) -> DataFrame:
    """Extract the ``price`` of the first matching element for each page and candidate selector (``place``).

    Pages are parsed in the scan task, so only a few small values per element are shuffled.
    """
    text = markup.all_text(col("element"))
    start_tag = regexp_extract("element", "[^>]*+>", 0)
    candidates = (
        log.focused_on(pages, "fetch_id")
        .fetches(*PRICE_SELECTORS, keep_page=True)
        .where(col("good") & _is_price_missing())
        .select(
            "fetch_id",
            posexplode(elements(col("page"), [Step("*")])).alias("position", "element"),
        )
        .withColumns(
            {
                "start_tag": start_tag,
                "price": positive_or_null(amount(text)),
                "length": length(text),
            }
        )
        .select(
            "fetch_id",
            "position",
            "price",
            "length",
            explode(_candidate_selectors(col("start_tag"))).alias("place"),
        )
    )
    return (
        get_first_per_key(candidates, ["fetch_id", "place"], "position")
        .drop("position")
        .join(pages, "fetch_id")
    )


def _select_best_candidate(candidates: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return each page's candidate with the highest-ranked of the given selectors.

    Selectors are ranked by agreement with previous prices, counting exact matches twice, then by the
    shortest text around the price, then by specificity.
    """
    agreement_score = col("n_agreeing") + col("n_equal")
    rank_key = struct(
        agreement_score, "agreement", -col("mean_length"), length("place"), "place"
    )
    return get_last_per_key(
        skew_join(
            candidates, selectors.withColumn("merit", rank_key), ["site", "place"]
        ),
        ["url"],
        "merit",
    )


def learn_price_selectors(
    pages: DataFrame,
    log: FetchLog,
    tolerance: float,
    min_pages: int,
    min_agreement: float,
) -> DataFrame:
    """Return each site's selectors that mostly agree with previous prices and rank first on enough pages.

    The second condition rejects wrapper elements and coincidental matches in favour of the price
    element itself, while still allowing a site to have one selector per page type.
    """
    candidates = materialize(
        extract_candidate_prices(pages.dropna(subset=["earlier_price"]), log)
    )
    within_tolerance = F.abs(col("price") / col("earlier_price") - 1) <= tolerance
    eligible_selectors = (
        candidates.groupBy("site", "place")
        .agg(
            count_if(within_tolerance).alias("n_agreeing"),
            (count_if(within_tolerance) / count("*")).alias("agreement"),
            count_if(col("price") == col("earlier_price")).alias("n_equal"),
            avg("length").alias("mean_length"),
        )
        .where((col("n_agreeing") >= min_pages) & (col("agreement") >= min_agreement))
    )
    selector_stats = (
        _select_best_candidate(candidates, eligible_selectors)
        .groupBy(*eligible_selectors.columns)
        .agg(count("*").alias("n_best"))
    )
    return selector_stats.where(col("n_best") >= min_pages)


def price_place_learning(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tolerance: float = 0.25,
    min_pages: int = 3,
    min_agreement: float = 0.6,
) -> DataFrame:
    """Learn new price selectors for redesigned competitor pages and recover the missing prices.

    Returns one row per recovered page and writes these rows to ``recovered_offers``. The learned
    selectors are written to ``price_places``, ready to be added to a profile.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    term = coalesce(
        *(
            when(site.search.matches("url"), site.search.value("url"))
            for site in tables.sites()
        )
    )
    log = tables.rival_log()
    pages = materialize(find_pages_without_price(log))
    selectors = write_table(
        learn_price_selectors(pages, log, tolerance, min_pages, min_agreement),
        f"{output}/price_places",
    )
    redesigned_pages = materialize(
        skew_join(pages, selectors.select("site").distinct(), ["site"], "left_semi")
    )
    candidates = materialize(
        extract_candidate_prices(redesigned_pages, log.under_hosts_of(redesigned_pages))
    )
    recovered_prices = _select_best_candidate(candidates, selectors).dropna(
        subset=["price"]
    )
    offers = recovered_prices.select(
        *_PAGE_COLUMNS, term.alias("search_term"), "price", "place", "agreement"
    )
    return write_table(offers, f"{output}/recovered_offers")
