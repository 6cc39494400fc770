"""A fetch log whose pages are parsed with the profile of the shops they come from.

Page HTML is by far the widest column. Every method extracts the requested fields in the scan
stage, so that only these few short values are ever grouped or joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    substring_index,
    when,
    xxhash64,
)

from pricelens.functions.places import Selector
from pricelens.functions.text import amount, is_filled
from pricelens.operators.extraction import extract
from pricelens.operators.picking import get_last_per_key
from pricelens.profiles import LOGIN_NOTICE, InvalidProfileError, Profile
from pricelens.schemas import FETCH_ORDER

# Selectors for the price on a competitor's page, in order of precedence.
PRICE_SELECTORS = ("lookup_price", "item_price", "tag_price")

# A work list of up to this many URLs is broadcast, as 8-byte hashes.
MAX_BROADCAST_URLS = 2_000_000
MAX_FILTERED_HOSTS = 100


def is_successful_fetch() -> Column:
    """Return whether a fetch has status 200 and a body. Never null."""
    return col("status").eqNullSafe(200) & is_filled("html")


def page_price() -> Column:
    """Parse the amount from the first non-null price field of a competitor's page."""
    return amount(coalesce(*PRICE_SELECTORS))


def missing_page_reason() -> Column:
    """Return the reason a URL left-joined to :meth:`FetchLog.url_states` has no page, or null if it has one."""
    return when(col("has_page").isNull(), "not_fetched").when(
        ~col("has_page"), "no_good_fetch"
    )


@dataclass(frozen=True)
class FetchLog:
    """Fetches (``fetch_id``, ``url``, ``fetched_at``, ``status``, ``html``), as a table or a stream.

    A fetch is *good* if it succeeded and shows no login notice. A URL's *current page* is its
    latest good fetch. Rows with the same ``fetch_id`` are duplicates.

    Attributes:
        rows: the fetch records.
        profile: the available selectors, keyed by field name.
        tasks: the number of partitions to repartition to before parsing. Set for a log too small to fill the cluster.
    """

    rows: DataFrame
    profile: Profile
    tasks: int | None = None

    def where(self, condition: Column) -> "FetchLog":
        """Filter the log by a condition, which is evaluated before any page is parsed."""
        return self.with_rows(self.rows.where(condition))

    def with_rows(self, rows: DataFrame) -> "FetchLog":
        """Return a copy of this log with the given rows and the same settings."""
        return replace(self, rows=rows)

    def for_url_states(self) -> "FetchLog":
        """Return the smallest available subset that gives the same :meth:`url_states` and :meth:`current_pages`."""
        return self

    def with_urls(self, condition: Column) -> "FetchLog":
        """Filter like :meth:`where`, on the URL alone, so that each URL keeps either all of its fetches or none."""
        return self.where(condition)

    def focused_on(self, work_list: DataFrame, key: str = "url") -> "FetchLog":
        """Prefilter the log, keeping at least all fetches whose key (the URL by default) is in the work list.

        A small list is broadcast to avoid parsing other pages. With a large one the log is returned
        unfiltered, because parsing pages in place is cheaper than shuffling them.
        """
        if work_list.count() > MAX_BROADCAST_URLS:
            return self
        key_hashes = broadcast(work_list.select(xxhash64(key).alias("wanted")))
        return replace(
            self,
            rows=self.rows.join(
                key_hashes, xxhash64(key) == col("wanted"), "left_semi"
            ),
        )

    def under_hosts_of(self, urls: DataFrame) -> "FetchLog":
        """Prefilter the log, keeping at least all fetches from the hosts of the given URLs.

        With few hosts, the filter is pushed down to the scan. With many, the log is returned unfiltered.
        """
        origins = (
            urls.select(substring_index("url", "/", 3))
            .distinct()
            .take(MAX_FILTERED_HOSTS + 1)
        )
        if len(origins) > MAX_FILTERED_HOSTS:
            return self
        origin_filters = (
            col("url").startswith(origin) for (origin,) in sorted(origins)
        )
        return self.with_urls(reduce(or_, origin_filters, lit(False)))

    def fetches(self, *fields: str, keep_page: bool = False) -> DataFrame:
        """Return all rows, including duplicates, with ``good``, ``login_failed`` and the fields in place of ``html``.

        With ``keep_page``, the cleaned ``page`` column is also kept, for content that no selector covers.
        """
        if conflicts := set(fields) & {
            *self.rows.columns,
            "page",
            "good",
            "login_failed",
        }:
            raise InvalidProfileError(
                f"these names are taken by the log: {', '.join(sorted(conflicts))}"
            )
        selectors = self._places(fields)
        df = self.rows.repartition(self.tasks) if self.tasks else self.rows
        df = df.withColumns(
            {
                "good": is_successful_fetch(),
                "html": when(is_successful_fetch(), col("html")),
            }
        )
        if LOGIN_NOTICE not in self.profile:
            return extract(df, selectors, keep_page).withColumn(
                "login_failed", lit(False)
            )
        df = extract(
            df, {**selectors, "login_failed": self.profile[LOGIN_NOTICE]}, keep_page
        )
        return df.withColumn("good", col("good") & ~col("login_failed"))

    def good_fetches(self, *fields: str) -> DataFrame:
        """Return the good fetches, including duplicates, with the fields in place of ``html``."""
        return (
            self.fetches(*fields)
            .where("good")
            .drop("good", "login_failed", "status", "redirect_to")
        )

    def current_pages(self, *fields: str) -> DataFrame:
        """Return the latest good fetch for each URL that has one, with the fields in place of ``html``."""
        return get_last_per_key(self.good_fetches(*fields), ["url"], *FETCH_ORDER)

    def url_states(self, *fields: str) -> DataFrame:
        """Return one row per fetched URL.

        ``has_page`` is true if the URL has a current page, which supplies ``fetch_id``, ``fetched_at``
        and the fields. ``login_failed`` is true if the login failed for any of its fetches.
        """
        good_fetch_order = when(col("good"), struct(*FETCH_ORDER))
        states = (
            self.fetches(*fields)
            .groupBy("url")
            .agg(
                max_by(struct(*FETCH_ORDER, *fields), good_fetch_order).alias("page"),
                F.max("login_failed").alias("login_failed"),
            )
        )
        return states.select(
            "url", col("page").isNotNull().alias("has_page"), "login_failed", "page.*"
        )

    def attempts(self) -> DataFrame:
        """Return each URL's distinct fetch count (``n_attempts``) and latest status (``last_status``)."""
        return self.rows.groupBy("url").agg(
            count_distinct("fetch_id").alias("n_attempts"),
            max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
        )

    def _places(self, names: Sequence[str]) -> dict[str, Selector]:
        if missing := [name for name in names if name not in self.profile]:
            raise InvalidProfileError(
                f"the profile has no place for {', '.join(missing)}"
            )
        return {name: self.profile[name] for name in names}
