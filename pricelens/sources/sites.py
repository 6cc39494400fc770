"""Competitor site registry and URL templates."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    inline,
    length,
    lit,
    struct,
    substring,
    when,
)

from pricelens.functions.text import ColumnOrName, to_column

# The registry is configuration that is inlined into the query plan as literals, so its size is capped.
MAX_SITES = 200

# ITEM_SITE's search results link to item pages; LOOKUP_SITE has one page per product number.
ITEM_SITE = "birch"
LOOKUP_SITE = "elm"
LOOKUP_PATH = "products/"


@dataclass(frozen=True)
class UrlTemplate:
    """A URL pattern with a single unescaped value between a fixed prefix and suffix.

    Jobs mostly extract the value from a fetched URL. This filters the log before any page is
    parsed and avoids cross joining the price list with the sites.
    """

    prefix: str
    suffix: str = ""

    def url(self, value: ColumnOrName) -> Column:
        """Build the URL for a value."""
        return concat(lit(self.prefix), value, lit(self.suffix))

    def matches(self, url: ColumnOrName) -> Column:
        """Return whether the URL matches this template."""
        has_affixes = to_column(url).startswith(self.prefix) & to_column(url).endswith(
            self.suffix
        )
        # A length predicate cannot be pushed down to the scan, and is only needed if the prefix and suffix can overlap.
        can_overlap = any(
            self.prefix.endswith(self.suffix[: i + 1]) for i in range(len(self.suffix))
        )
        return (
            has_affixes & (length(url) >= len(self.prefix + self.suffix))
            if can_overlap
            else has_affixes
        )

    def value(self, url: ColumnOrName) -> Column:
        """Extract the value from a matching URL."""
        return substring(
            url, len(self.prefix) + 1, length(url) - len(self.prefix + self.suffix)
        )


@dataclass(frozen=True)
class Site:
    """A competitor site with its URL templates for search and product number lookup."""

    name: str
    search: UrlTemplate
    lookup: UrlTemplate


@dataclass(frozen=True)
class Sites:
    """The registry of competitor sites, sorted by name."""

    members: tuple[Site, ...]

    @classmethod
    def from_table(cls, registry_df: DataFrame) -> "Sites":
        """Load and validate the registry (``site``, ``base_url``, ``search_template``)."""
        rows = registry_df.take(MAX_SITES + 1)
        if not 1 <= len(rows) <= MAX_SITES or len({row.site for row in rows}) < len(
            rows
        ):
            raise ValueError(
                f"the registry must list from 1 to {MAX_SITES} sites, each once"
            )
        for row in rows:
            if None in tuple(row) or row.search_template.count("{}") != 1:
                raise ValueError(
                    f"a site needs a name, a base URL and a search template with one {{}}: {row}"
                )
        sites = [
            Site(
                row.site,
                UrlTemplate(*row.search_template.split("{}")),
                UrlTemplate(row.base_url + LOOKUP_PATH),
            )
            for row in rows
        ]
        return cls(tuple(sorted(sites, key=lambda site: site.name)))

    def __iter__(self) -> Iterator[Site]:
        return iter(self.members)

    @property
    def names(self) -> list[str]:
        """The names of all sites."""
        return [site.name for site in self]

    def named(self, name: str) -> Site:
        """Look up a site by name."""
        if name not in self.names:
            raise ValueError(
                f"unknown site {name!r}; the registry has {', '.join(self.names)}"
            )
        return self.members[self.names.index(name)]

    def each_site(self) -> Column:
        """Return a generator expression that emits one ``site`` row per competitor."""
        return explode(lit(self.names)).alias("site")

    def each_search(self, term: ColumnOrName) -> Column:
        """Return a generator expression that emits each competitor's ``site`` and search ``url`` for the term."""
        return inline(
            array(
                *(
                    struct(_site_name_column(site), site.search.url(term).alias("url"))
                    for site in self
                )
            )
        )

    def is_search(self, url: ColumnOrName) -> Column:
        """Return whether the URL matches any competitor's search template."""
        return reduce(or_, (site.search.matches(url) for site in self))

    def searched_for(self, url: ColumnOrName) -> Column:
        """Parse a search URL into ``site`` and ``search_term`` rows. Other URLs generate no rows."""
        searches = [
            when(
                site.search.matches(url),
                struct(
                    _site_name_column(site), site.search.value(url).alias("search_term")
                ),
            )
            for site in self
        ]
        return inline(array_compact(array(*searches)))


def _site_name_column(site: Site) -> Column:
    return lit(site.name).alias("site")
