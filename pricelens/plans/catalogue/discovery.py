"""Catalogue discovery: traverse each storefront from its home page through categories and paginated listings to products.

The fetch log is parsed once into a narrow table of links per URL. Each level of the site is then resolved
by joining the URLs discovered so far, along with their category names, to that table.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    inline_outer,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    when,
)

from pricelens.actions import run_concurrently
from pricelens.functions.places import links
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.schemas import CATALOGUE_SCHEMA, CATEGORY_COLUMNS
from pricelens.sources.fetch_log import FetchLog, missing_page_reason
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_csv, write_table
from pricelens.sources.tables import Inputs, Tables

# Storefront layout: the home URL suffix, the category without sub-categories, and the pagination format.
HOME_SUFFIX = "/store/"
UNDIVIDED_CATEGORY = "Other"
PAGE_PARAMETER = "&page="
PAGE_NUMBER_PATTERN = "page=([0-9]+)"

_CATEGORY_TREE_SELECTORS = ("category_links", "sub_category_links")
DISCOVERY_SELECTORS = (*_CATEGORY_TREE_SELECTORS, "last_page_href", "product_links")
_PAGES_PER_BLOCK = 10_000
_MAX_PAGES = 2**63 - 1
_PAGINATED_URL_PATTERN = rf"(?s)\A(.*){PAGE_PARAMETER}([1-9][0-9]*)\z"


def page_count(last_page_href: Column | str) -> Column:
    """Parse a listing's page count from its last-page link, defaulting to 1."""
    digits = regexp_extract(last_page_href, PAGE_NUMBER_PATTERN, 1)
    return when(
        digits != "", coalesce(digits.try_cast("bigint"), lit(_MAX_PAGES))
    ).otherwise(1)


def page_url(page_no_column: str) -> Column:
    """Build a page URL for a listing (``listing_url``, ``page_count``). Single-page listings use the listing URL."""
    paginated_url = concat(
        "listing_url", lit(PAGE_PARAMETER), col(page_no_column).cast("string")
    )
    return when(col("page_count") == 1, col("listing_url")).otherwise(paginated_url)


def expand_listing_pages(listings: DataFrame) -> DataFrame:
    """Explode listings (``listing_url``, ``page_count``) into one row per page, with ``page_no`` and ``page_url``.

    Very long listings are split into blocks to spread the work across tasks.
    """
    first_page = col("first_page")
    n_pages = col("page_count")
    return (
        listings.where(n_pages >= 1)
        .withColumn(
            "first_page", explode(sequence(lit(1), n_pages, lit(_PAGES_PER_BLOCK)))
        )
        .repartition("listing_url", "first_page")
        .withColumn(
            "page_no",
            explode(
                sequence(
                    first_page, least(first_page + (_PAGES_PER_BLOCK - 1), n_pages)
                )
            ),
        )
        .withColumn("page_url", page_url("page_no"))
        .drop("first_page")
    )


def match_listing_pages(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the pages whose ``url`` is a numbered page of a listing, adding ``listing_url`` and ``page_no``.

    This is a range join of fetched page numbers against each listing's page range, so its cost does not depend
    on the listing's reported page count. Both sides are materialized, so Spark itself splits the skewed partition
    of a listing with very many pages.
    """
    listing_url, digits = (
        regexp_extract("url", _PAGINATED_URL_PATTERN, group) for group in (1, 2)
    )
    numbered_pages = (
        pages.where(col("url").contains(PAGE_PARAMETER))
        .withColumns({"listing_url": listing_url, "page_no": digits.try_cast("bigint")})
        .dropna(subset=["page_no"])
    )
    joined = numbered_pages.join(listings.where("page_count > 1"), "listing_url")
    return joined.where("page_no <= page_count").drop("page_count")


def find_page_gaps(listings: DataFrame, existing_pages: DataFrame) -> DataFrame:
    """Return each listing's page ranges (``first_page`` to ``last_page``) missing from ``existing_pages`` (``page_no``).

    Uses a sweep line: a listing opens a gap after page 0 and closes it at its last page, and an existing page closes
    a gap before itself and opens one after. Opposite boundaries cancel out, so only gap endpoints are sorted.
    """
    boundaries = listings.selectExpr(
        "listing_url", "stack(2, 0L, 1, page_count, -1) as (page, change)"
    ).union(
        existing_pages.selectExpr(
            "listing_url", "stack(2, page_no - 1, -1, page_no, 1)"
        )
    )
    gaps = (
        boundaries.groupBy("listing_url", "page")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .withColumn(
            "last_page",
            lead("page").over(Window.partitionBy("listing_url").orderBy("page")),
        )
        .where("change > 0")
    )
    return gaps.select(
        "listing_url", (col("page") + 1).alias("first_page"), "last_page"
    )


class Discovery:
    """A level-by-level traversal of the stored storefronts, using only current pages.

    ``pages`` holds the state of every fetched URL, with the values the given selectors extract from its current page.
    """

    def __init__(
        self, log: FetchLog, selectors: Sequence[str] = DISCOVERY_SELECTORS
    ) -> None:
        self.pages = materialize(log.url_states(*selectors))

    def _visit(self, frontier: DataFrame) -> DataFrame:
        """Left join each ``url`` to its parsed page. The page columns are null if it was never fetched."""
        return frontier.join(self.pages, "url", "left")

    @cached_property
    def _homes(self) -> DataFrame:
        return self.pages.where(col("url").endswith(HOME_SUFFIX))

    @cached_property
    def _categories(self) -> DataFrame:
        exploded_links = inline(links("category_links")).alias("category_name", "url")
        return self._homes.select(
            col("url").alias("home_url"), "category_links"
        ).select("home_url", exploded_links)

    @cached_property
    def _category_pages(self) -> DataFrame:
        return self._visit(
            self._categories.where(col("category_name") != UNDIVIDED_CATEGORY)
        )

    @cached_property
    def tree(self) -> DataFrame:
        """``home_url``, ``category_name``, ``sub_category`` and ``listing_url``; the last two are null if no links were found."""
        leaf_categories = self._categories.where(
            col("category_name") == UNDIVIDED_CATEGORY
        ).select(
            "home_url",
            "category_name",
            col("category_name").alias("sub_category"),
            col("url").alias("listing_url"),
        )
        exploded_links = inline_outer(links("sub_category_links")).alias(
            "sub_category", "listing_url"
        )
        sub_categories = self._category_pages.select(
            "home_url", "category_name", exploded_links
        )
        return materialize(leaf_categories.unionByName(sub_categories).distinct())

    @cached_property
    def _listing_visits(self) -> DataFrame:
        url_states = self._visit(
            self.tree.select(col("listing_url").alias("url")).dropna().distinct()
        )
        n_pages = page_count("last_page_href").alias("page_count")
        return materialize(
            url_states.select(
                "url",
                "has_page",
                "product_links",
                col("url").alias("listing_url"),
                n_pages,
            )
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The ``listing_url`` and ``page_count`` of every listing that has a current page."""
        return self._listing_visits.where("has_page").select(
            "listing_url", "page_count"
        )

    @cached_property
    def fetched_pages(self) -> DataFrame:
        """The pages (``url``) of :attr:`listings` that were fetched at least once, with their ``product_links``."""
        numbered_pages = match_listing_pages(
            self.pages.select("url", "has_page", "product_links"), self.listings
        )
        single_pages = self._listing_visits.where(
            "has_page and page_count = 1"
        ).withColumnRenamed("page_count", "page_no")
        return materialize(numbered_pages.unionByName(single_pages))

    @cached_property
    def listing_pages(self) -> DataFrame:
        """Every page (``url``) of :attr:`listings`, fetched or not, with its parsed content."""
        return materialize(
            self._visit(
                expand_listing_pages(self.listings).withColumnRenamed("page_url", "url")
            )
        )

    def products(self) -> DataFrame:
        """Return the catalogue: one row per product link on each page of each category and sub-category."""
        current_pages = self.fetched_pages.where("has_page").select(
            "listing_url", "url", "product_links"
        )
        categorized_pages = (
            self.tree.join(current_pages, "listing_url")
            .select(*CATEGORY_COLUMNS, "url", "product_links")
            .distinct()
        )
        return categorized_pages.select(
            *CATEGORY_COLUMNS, inline(links("product_links"))
        ).toDF(*CATALOGUE_SCHEMA.names)

    def errors(self) -> list[DataFrame]:
        """Return error records for failed logins and, at each level, for missing pages and anchors without an href.

        Consecutive unfetched listing pages are reported as one error, with a key suffix such as ``page=4..900``.
        """

        def missing_href_reason(selector: str) -> Column:
            return when(
                array_size(links(selector)) < array_size(selector),
                "anchor_without_href",
            )

        missing_reason = missing_page_reason()
        first_page = col("first_page")
        last_page = col("last_page")
        gap_key = concat(
            "listing_url",
            lit(PAGE_PARAMETER),
            concat_ws("..", first_page, when(last_page > first_page, last_page)),
        )
        return [
            build_error_records(
                self.pages, "login", "url", when(col("login_failed"), "login_failed")
            ),
            build_error_records(
                self._homes,
                "home",
                "url",
                missing_reason,
                missing_href_reason("category_links"),
            ),
            build_error_records(
                self._category_pages,
                "category",
                "url",
                missing_reason,
                missing_href_reason("sub_category_links"),
            ),
            build_error_records(self._listing_visits, "listing", "url", missing_reason),
            build_error_records(
                self.fetched_pages,
                "listing_page",
                "url",
                missing_reason,
                missing_href_reason("product_links"),
            ),
            build_error_records(
                find_page_gaps(self.listings, self.fetched_pages),
                "listing_page",
                gap_key,
                lit("not_fetched"),
            ),
        ]

    def write_catalogue(self, path: str) -> DataFrame:
        """Write :meth:`products` as CSV and return the materialized DataFrame."""
        catalogue = materialize(self.products())
        write_csv(catalogue, path)
        return catalogue

    def walked(self) -> "Discovery":
        """Materialize every level and return ``self``, so that multiple threads can use it without recomputation."""
        _ = self.fetched_pages
        return self


def catalogue_discovery(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the catalogue from the stored pages of all storefronts.

    A product linked twice produces two rows, and a missing page produces none.
    Writes ``catalogue.csv`` and ``errors``.
    """
    output = resolve_output_folder(spark, output)
    discovery = Discovery(Tables(spark, inputs).shop_log()).walked()
    catalogue, _ = run_concurrently(
        spark,
        lambda: discovery.write_catalogue(f"{output}/catalogue.csv"),
        lambda: write_errors(f"{output}/errors", *discovery.errors()),
    )
    return catalogue


def category_tree(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List each storefront's categories and sub-categories with the listing URLs to fetch next.

    Writes ``category_tree``.
    """
    tree = Discovery(Tables(spark, inputs).shop_log(), _CATEGORY_TREE_SELECTORS).tree
    return write_table(tree, f"{resolve_output_folder(spark, output)}/category_tree")


def listing_page_frontier(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Expand every listing into its numbered pages and flag those that have been fetched.

    Writes the unfetched pages to ``listing_frontier``.
    """
    pages = Discovery(Tables(spark, inputs).shop_log()).listing_pages.select(
        "listing_url",
        "page_no",
        "page_count",
        col("url").alias("page_url"),
        coalesce("has_page", lit(False)).alias("fetched"),
        array_size(links("product_links")).cast("bigint").alias("n_products"),
    )
    unfetched_pages = pages.where("not fetched").drop("fetched", "n_products")
    write_table(
        unfetched_pages, f"{resolve_output_folder(spark, output)}/listing_frontier"
    )
    return pages


def listing_page_gaps(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List the ranges of listing pages without a current page for the fetcher, one row per range regardless of length.

    Writes ``listing_gaps``.
    """
    discovery = Discovery(Tables(spark, inputs).shop_log())
    gaps = find_page_gaps(discovery.listings, discovery.fetched_pages.where("has_page"))
    gaps = discovery.listings.join(gaps, "listing_url").withColumn(
        "first_url", page_url("first_page")
    )
    return write_table(gaps, f"{resolve_output_folder(spark, output)}/listing_gaps")


def compare_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the URLs that were added or removed, or whose set of names or categories changed.

    The sets are never collected. Each name and category pair of a URL is a separate row, flagged with the
    catalogues it occurs in, so this scales to a URL that is listed a million times.
    """
    combined = old.select(
        *CATALOGUE_SCHEMA.names, lit(False).alias("is_new")
    ).unionByName(new.select(*CATALOGUE_SCHEMA.names, lit(True).alias("is_new")))
    is_categorized = col("category_name").isNotNull() & col("sub_category").isNotNull()
    url_attributes = (
        combined.dropna(subset=["url"])
        .withColumn("pair", when(is_categorized, array(*CATEGORY_COLUMNS)))
        .selectExpr(
            "url", "is_new", "stack(2, product_name, null, null, pair) as (name, place)"
        )
        .groupBy("url", "name", "place")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    in_old = col("in_old")
    in_new = col("in_new")
    name = col("name")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .otherwise("changed")
    )
    url_changes = url_attributes.groupBy("url").agg(
        change_type.alias("change_type"),
        bool_or((in_old != in_new) & name.isNotNull()).alias("renamed"),
        bool_or((in_old != in_new) & col("place").isNotNull()).alias("moved"),
        F.min(when(in_old, name)).alias("old_name"),
        F.min(when(in_new, name)).alias("new_name"),
    )
    in_both = col("change_type") == "changed"
    return url_changes.withColumns(
        {flag: col(flag) & in_both for flag in ("renamed", "moved")}
    ).where(~in_both | col("renamed") | col("moved"))


def catalogue_changes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compare a newly discovered catalogue with the previous one to find added, removed, renamed or moved products.

    Writes ``catalogue_changes``.
    """
    tables = Tables(spark, inputs)
    changes = compare_catalogues(
        tables.read("catalogue_rows"), Discovery(tables.shop_log()).products()
    )
    return write_table(
        changes, f"{resolve_output_folder(spark, output)}/catalogue_changes"
    )
