import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, to_timestamp, unix_seconds

from pricelens.functions import text, times, urls
from tests.brute_force import pages

CASES = {
    text.amount: {
        "C$ 1,234.50": 1234.5,
        "1 234,50 $": 123450.0,
        "-5.": 5.0,
        ".5": 0.5,
        "1e3": 13.0,
        "$9.99 ea.": None,
        ".": None,
        "٣": None,
        "": None,
    },
    text.printed_number: {
        "1\xa0234,50 $": 1234.5,
        "CA$1,234.5 ea.": 1234.5,
        "approx. 1.234.567 kr": 1234567.0,
        "12": 12.0,
        "$10 - $20": None,
        "1.2.3": None,
        "$.50": None,
        "Call": None,
    },
    text.whole_number: {
        " 1,024\xa0": 1024,
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "1.0": None,
        "1 2": None,
    },
    text.search_term: {"AB-1 2": "AB12", "a\t_\xa0b": "a\t_\xa0b", "- -": ""},
    text.code: {"ab-0é1 ß": "AB01", "": ""},
    text.plain_code: {
        "00-12a": "12A",
        "0a01": "A01",
        "N/A": None,
        "000": None,
        "00x": None,
    },
    text.words: {
        "Ø76 pad, PAD_2.5": ["ø76", "pad", "2", "5"],
        "e\N{COMBINING ACUTE ACCENT} é": ["e", "é"],
        "!": [],
    },
    urls.host: {
        "https://a.example:1/x": "a.example:1",
        "x://h?q=y://z": "h",
        "mailto:a@b": "",
    },
    urls.canonical: {
        "u?b=1&&a=2&b=1#c?d": "u?a=2&b=1&b=1",
        "u?&": "u",
        "u#x?a": "u",
        "?B&a?": "?B&a?",
    },
    urls.product_number: {
        "p?pn=A%2520B%252FC": "A B/C",
        "p?pn=A+B%2BC%252B": "A B+C+",
        "p?mpn=7&pn=&pn=007&pn=0": "007",
        "p?pn=%41%zz%": "A%zz%",
        "p?pn=%C3%98%FF": "Ø\N{REPLACEMENT CHARACTER}",
        "p?pn=1;x=2#pn=3": "1;x=2",
        "p#?pn=1": "",
        "p?x=?pn=1": "",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_and_propagates_nulls(function, evaluate):
    cases = {**CASES[function], None: None}
    assert dict(zip(cases, evaluate(function("value"), cases))) == cases


def test_strip_trims_only_unicode_whitespace(evaluate):
    whitespace = "".join(
        map(
            chr,
            [
                *range(9, 14),
                32,
                133,
                160,
                5760,
                *range(8192, 8203),
                8232,
                8233,
                8239,
                8287,
                12288,
            ],
        )
    )
    non_whitespace = "\N{ZERO WIDTH SPACE}a\x1f"
    assert evaluate(
        text.strip("value"),
        [f"{whitespace}a b{whitespace}", whitespace, non_whitespace],
    ) == ["a b", "", non_whitespace]


def test_availability_is_never_null(evaluate):
    stock_statuses = ["3 In Stock", "Not In Stock", "in stock", None]
    assert evaluate(text.is_available("value"), stock_statuses) == [
        True,
        False,
        False,
        False,
    ]


def test_hrefs_are_resolved_against_base_url(evaluate):
    hrefs = {
        "x?p=/": "https://h/a/x?p=/",
        "/x": "https://h/x",
        "../x": "https://h/a/../x",
        "Mailto:a": "Mailto:a",
        "#top": None,
        "": None,
        None: None,
    }
    assert evaluate(
        urls.resolve_url(lit("https://h/a/b?c=/d#/e"), col("value")), hrefs
    ) == list(hrefs.values())


def test_product_number_matches_stdlib_on_random_urls(evaluate):
    rng = random.Random(1)
    url_tokens = [
        "pn=",
        "&pn=",
        "&",
        "#",
        "?",
        "%",
        "%25",
        "25",
        "%C3",
        "%A9",
        "%E2%82",
        "%ED%A0%80",
        "+",
        "2B",
        "é",
        "\n",
    ]
    cases = [
        "p?pn=" + "".join(rng.choices(url_tokens, k=rng.randrange(9)))
        for _ in range(2000)
    ]
    assert evaluate(urls.product_number("value"), cases) == [
        pages.product_number(url) for url in cases
    ]


def test_timestamps_truncate_to_utc_day_and_hour(evaluate):
    timestamps = [
        "2025-03-03T23:59:59.9Z",
        "2025-03-04T00:00:00Z",
        "1969-12-31T23:30:00.5Z",
    ]
    timestamp_col = to_timestamp("value")
    assert evaluate(times.utc_day(timestamp_col), timestamps) == [
        date(2025, 3, 3),
        date(2025, 3, 4),
        date(1969, 12, 31),
    ]
    assert evaluate(unix_seconds(times.utc_hour(timestamp_col)) / 3600, timestamps) == [
        483623,
        483624,
        -1,
    ]
