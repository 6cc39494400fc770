"""Column expressions for raw request URLs.

Stored URLs contain spaces and other unescaped characters that ``parse_url`` rejects, so they are
parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    url_decode,
    when,
)

from pricelens.functions.text import ColumnOrName

# The query parameter that holds the product number in the shop's product URLs.
PRODUCT_NUMBER_PARAMETER = "pn"


def host(url: ColumnOrName) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(url, "://([^/?#]*)", 1)


def resolve_url(page_url: ColumnOrName, href: Column) -> Column:
    """Resolve an href against the page URL. Returns null for empty or fragment-only hrefs."""
    origin = regexp_extract(page_url, r"(?s)\A.*?://[^/?#]*", 0)
    base_url = regexp_extract(page_url, r"\A[^?#]*/", 0)
    return (
        when(href.startswith("/"), concat(origin, href))
        .when(href.rlike(r"\A[A-Za-z]+:"), href)
        .when((href != "") & ~href.startswith("#"), concat(base_url, href))
    )


def _query_pairs(url: ColumnOrName) -> Column:
    """Split the query string into its non-empty key-value pairs, preserving order."""
    return array_remove(split(regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&"), "")


def canonical(url: ColumnOrName) -> Column:
    """Canonicalize a URL by dropping its fragment and sorting its query parameters."""
    pairs = _query_pairs(url)
    separator = when(array_size(pairs) > 0, "?").otherwise("")
    return concat(
        regexp_extract(url, r"\A[^?#]*", 0),
        separator,
        array_join(sort_array(pairs), "&"),
    )


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%xx`` as UTF-8, preserving ``+`` and any ``%`` without two hex digits. Invalid bytes become U+FFFD."""
    bare_percents_escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java would otherwise emit a single U+FFFD for all three bytes of an encoded surrogate.
    surrogates_invalidated = regexp_replace(
        bare_percents_escaped, "(?i)%ED(?=%[AB])", "%FF"
    )
    return url_decode(replace(surrogates_invalidated, lit("+"), lit("%2B")))


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return a query parameter's first non-empty value, form-decoded, or an empty string if there is none."""
    value = regexp_extract(url, rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]+)", 1)
    return percent_decode(translate(value, "+", " "))


def product_number(url: ColumnOrName) -> Column:
    """Extract the product number from a shop URL. The shop double-encodes it, so it is decoded twice."""
    return percent_decode(query_parameter(url, PRODUCT_NUMBER_PARAMETER))
