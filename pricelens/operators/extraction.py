"""Extract named fields from a batch or streaming DataFrame of pages, in one pass and without a shuffle."""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from pricelens.functions.markup import may_contain_encoded_chars, normalize_html
from pricelens.functions.places import Selector


# Cache these expressions: building them takes hundreds of JVM calls, and they are not bound to a DataFrame.
@cache
def _normalized_html() -> Column:
    return normalize_html("html")


@cache
def _extract_value(place: Selector) -> Column:
    return place.value(col("page"), col("url"))


def extract(
    pages: DataFrame, selectors: Mapping[str, Selector], keep_page: bool = False
) -> DataFrame:
    """Replace the ``html`` column with one column per selector. Links are resolved against the page's ``url``.

    HTML is normalized only for pages that might match a selector. With ``keep_page``, every page is
    normalized and returned in the ``page`` column.
    """
    html = col("html")
    prefilter_chars = "".join(
        literal for selector in selectors.values() for literal in selector.traces
    )
    may_match = reduce(
        or_,
        [
            *(selector.may_be_on(html) for selector in selectors.values()),
            may_contain_encoded_chars(html, prefilter_chars),
        ],
    )
    pages = pages.withColumn(
        "page", _normalized_html() if keep_page else when(may_match, _normalized_html())
    ).drop("html")
    if selectors:
        fields = [
            _extract_value(selector).alias(name) for name, selector in selectors.items()
        ]
        # Use a generator so predicate pushdown cannot duplicate the parsing expressions in each downstream filter.
        pages = pages.select("*", inline(array(struct(*fields))))
    return pages if keep_page else pages.drop("page")
