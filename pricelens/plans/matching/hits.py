"""Identifier matching: search a competitor site for each SKU and compare it with the identifiers of each hit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from pricelens.actions import run_concurrently
from pricelens.functions.text import amount, plain_code
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.joins import find_hot_keys, skew_join
from pricelens.plans.current_rows import get_distinct_skus, get_latest_price_entries
from pricelens.schemas import text_schema
from pricelens.sources.fetch_log import FetchLog, missing_page_reason
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sites import ITEM_SITE, Site
from pricelens.sources.stores import AppendStore
from pricelens.sources.tables import Inputs, Tables

IDENTIFIER_COLUMNS = ("part_no", "sku_id")
PAIR_KEY = ["query_sku", "url"]
MATCHED_SCHEMA = text_schema("product_name", "query_sku", "price", "url")
UNMATCHED_SCHEMA = text_schema("query_sku", "part_no", "sku_id", "url")


def is_match() -> Column:
    """Return whether ``query_sku`` exactly matches any of the item's identifiers. Never null."""
    return coalesce(col("query_sku").isin(*map(col, IDENTIFIER_COLUMNS)), lit(False))


class SkuSearch:
    """Search pages and result items for a table of distinct SKUs on one site.

    SKUs are searched verbatim, including dashes and spaces. The site's search pages are read
    first, followed by the remaining pages on its host and on any host that the results link to.

    Attributes:
        pages: the state of each of those URLs, with the item fields of its current page.
        searches: the SKU rows, with ``oemsku`` renamed to ``query_sku`` and the state of their search ``url``.
        results: one row per SKU and distinct result ``url``, with the state and fields of the item page.
        hits: the results that have a current page.
    """

    def __init__(
        self, skus: DataFrame, log: FetchLog, site: Site, *item_fields: str
    ) -> None:
        skus = skus.drop("search_term").withColumnRenamed("oemsku", "query_sku")
        fields = (*IDENTIFIER_COLUMNS, *item_fields)
        is_search = site.search.matches("url")
        search_states = log.with_urls(is_search).url_states("result_links", *fields)
        search_states = materialize(
            search_states.withColumn("result_links", array_distinct("result_links"))
        )
        result_url = explode("result_links").alias("url")
        site_prefix = search_states.sparkSession.range(1).select(
            lit(site.search.prefix)
        )
        other_states = (
            log.with_urls(~is_search)
            .under_hosts_of(search_states.select(result_url).union(site_prefix))
            .url_states(*fields)
        )
        self.pages = search_states.drop("result_links").unionByName(
            materialize(other_states)
        )

        search_pages = search_states.select("url", "has_page", "result_links")
        self.searches = skus.withColumn("url", site.search.url("query_sku")).join(
            search_pages, "url", "left"
        )
        # Promoted items appear in a large share of searches, which skews the join.
        hot_urls = find_hot_keys(search_pages.select(result_url), ["url"])
        sku_url_pairs = self.searches.select(*skus.columns, result_url)
        self.results = skew_join(
            sku_url_pairs, self.pages, ["url"], "left", hot=hot_urls
        )
        self.hits = self.results.where("has_page")


def classify_hits(search: SkuSearch) -> DataFrame:
    """Add a ``matched`` flag to each hit, plus the item title and price for matches. ``search`` must include both fields."""
    return search.hits.select(
        *PAIR_KEY,
        is_match().alias("matched"),
        *IDENTIFIER_COLUMNS,
        when(is_match(), col("item_title")).alias("product_name"),
        when(is_match(), col("item_price")).alias("price"),
    )


def competitor_sku_match(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = ITEM_SITE,
) -> DataFrame:
    """Search one competitor site for each SKU and classify the hits as matched or unmatched.

    A pair is appended to the ``matched`` or ``unmatched`` store only if neither already contains
    it, so reruns create no duplicates. Missing search and item pages are written to ``errors``.
    """
    tables, output = Tables(spark, inputs), resolve_output_folder(spark, output)
    skus = get_distinct_skus(tables.read("price_list"))
    competitor = tables.sites().named(site)
    search = SkuSearch(skus, tables.rival_log(), competitor, "item_title", "item_price")
    pairs = materialize(classify_hits(search))
    matched_store = AppendStore(spark, f"{output}/matched", MATCHED_SCHEMA)
    unmatched_store = AppendStore(spark, f"{output}/unmatched", UNMATCHED_SCHEMA)
    new_pairs = pairs.join(
        matched_store.read()
        .select(PAIR_KEY)
        .union(unmatched_store.read().select(PAIR_KEY)),
        PAIR_KEY,
        "left_anti",
    )
    missing_searches = build_error_records(
        search.searches, "search", "url", missing_page_reason()
    )
    missing_items = build_error_records(
        search.results, "item", "url", missing_page_reason()
    ).distinct()
    run_concurrently(
        spark,
        lambda: (
            matched_store.append(new_pairs.where("matched")),
            unmatched_store.append(new_pairs.where("not matched")),
        ),
        lambda: write_errors(f"{output}/errors", missing_searches, missing_items),
    )
    return pairs


def unmatched_recovery(
    spark: SparkSession, inputs: Inputs, *, site: str = ITEM_SITE
) -> DataFrame:
    """Recover unmatched hits whose identifier differs from the SKU only in case, punctuation or leading zeros."""
    tables = Tables(spark, inputs)
    skus = get_distinct_skus(tables.read("price_list"))
    competitor = tables.sites().named(site)
    unmatched = SkuSearch(
        skus, tables.rival_log(), competitor, "item_price"
    ).hits.where(~is_match())

    def match_normalized(identifier: str) -> Column:
        match_details = struct(
            lit(identifier).alias("matched_on"), col(identifier).alias("found_code")
        )
        return when(plain_code(identifier) == plain_code("query_sku"), match_details)

    return (
        unmatched.withColumn(
            "found", coalesce(match_normalized("sku_id"), match_normalized("part_no"))
        )
        .where("found is not null")
        .select(*PAIR_KEY, "found.*", amount("item_price").alias("price"))
    )


def match_funnel_by_brand(
    spark: SparkSession, inputs: Inputs, *, site: str = ITEM_SITE
) -> DataFrame:
    """Count the SKUs per brand that were searched, had hits, were matched, and were matched more than once."""
    tables = Tables(spark, inputs)
    entries = get_latest_price_entries(
        tables.read("price_list").select("line_no", "oemsku", "brand")
    ).drop("line_no")
    search = SkuSearch(entries, tables.rival_log(), tables.sites().named(site))
    match_counts = search.hits.groupBy("query_sku").agg(
        count_if(is_match()).alias("n_matches")
    )
    return (
        search.searches.join(match_counts, "query_sku", "left")
        .groupBy("brand")
        .agg(
            count("*").alias("n_skus"),
            count_if("has_page").alias("n_searched"),
            count("n_matches").alias("n_with_hits"),
            count_if(col("n_matches") >= 1).alias("n_matched"),
            count_if(col("n_matches") >= 2).alias("n_ambiguous"),
        )
        .withColumn("match_rate", try_divide("n_matched", "n_searched"))
    )
