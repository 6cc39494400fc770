"""Invariant checks on the output of sampling, approximation and machine learning jobs."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean, median

from tests.brute_force.pages import product_number
from tests.brute_force.tables import above_zero, answered, group, parse_fetch


def product_number_sample(data, rows):
    population = {
        (row.line_no, row.product_number, row.url) for row in data.product_rows
    }
    assert len(set(rows)) == len(rows) == min(500, len(population))
    assert set(rows) <= population


def brand_sample_price_comparison(data, rows):
    lines = {line.line_no: line for line in data.price_list}
    brand_sizes = Counter(
        line.brand for line in data.price_list if line.brand is not None
    )
    assert Counter(row.brand for row in rows) == {
        brand: min(size, 5) for brand, size in brand_sizes.items()
    }
    assert len({row.line_no for row in rows}) == len(rows)
    for row in rows:
        offers = [
            None if row.oemsku is None else data.offer(site, row.oemsku)
            for site in sorted(data.sites)
        ]
        assert row == (*lines[row.line_no], *offers)


def competitor_number_lookup(data, rows):
    excluded = {None, "", *(row.product_number for row in data.lookup_rows)}
    urls = {
        number: data.lookup_url(number)
        for number in {row.product_number for row in data.product_rows} - excluded
    }
    assert len(set(rows)) == len(rows) == min(2000, len(urls))
    assert set(rows) <= {
        (number, data.rival_field(url, "lookup_price"), url)
        for number, url in urls.items()
    }


def stream_product_resume(data, rows):
    expected_urls = data.listings.keys() & data.shop.pages.keys() - data.records.keys()
    assert sorted(row.url for row in rows) == sorted(expected_urls)
    fetches_by_id = {fetch.fetch_id: fetch for fetch in data.shop.good}
    for row in rows:
        url = fetches_by_id[row.fetch_id].url
        fields = parse_fetch(fetches_by_id[row.fetch_id]).product_fields
        assert row == (
            url,
            *data.listings[url],
            product_number(url),
            row.fetch_id,
            *fields,
        )


def approx_pending_urls(data, rows):
    excluded = {None, *data.records}
    pending = {
        row.url: row.line_no
        for row in reversed(data.catalogue_rows)
        if row.url not in excluded
    }
    assert len(set(rows)) == len(rows) >= len(pending) - max(3, len(pending) / 100)
    assert set(rows) <= set(pending.items())


def approx_distinct_urls(data, rows):
    fetch_groups = group(data.rival.fetches, lambda f: (f.site, f.fetched_at.date()))
    fetch_groups |= group(data.rival.fetches, lambda f: (f.site, None))
    assert Counter(row[:2] for row in rows) == Counter(list(fetch_groups))
    for site, day, *estimates in rows:
        for estimate, fetches in zip(
            estimates,
            (fetch_groups[site, day], filter(answered, fetch_groups[site, day])),
        ):
            exact_count = len({fetch.url for fetch in fetches})
            assert abs(estimate - exact_count) <= max(2, exact_count * 0.05)


def approx_price_quantiles(data, rows):
    fetches_by_site = group(
        (f for f in data.rival.current.values() if above_zero(parse_fetch(f).price)),
        lambda fetch: fetch.site,
    )
    assert sorted(row[:2] for row in rows) == [
        (s, p) for s in sorted(fetches_by_site) for p in (1, 10, 25, 50, 75, 90, 99)
    ]
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.site, row.price, row.percent_point)
    )
    for site, percentile, n_prices, price in rows:
        prices = sorted(parse_fetch(fetch).price for fetch in fetches_by_site[site])
        assert n_prices == len(prices) and price in prices
        assert 100 * bisect_left(prices, price) <= (percentile + 0.5) * n_prices
        assert 100 * bisect_right(prices, price) >= (percentile - 0.5) * n_prices


def frequent_urls(data, rows):
    counts = Counter(row.url for row in data.rival_pages)
    total = len(data.rival_pages)
    assert {url for url in counts if counts[url] >= total / 1000} <= {
        row.url for row in rows
    }
    for url, n_rows, n_total in rows:
        assert n_total == total and counts[url] >= total / 2000
        assert abs(n_rows - counts[url]) <= math.ceil(total / 2000)


def category_suggestion(data, rows):
    named_rows = {
        row.line_no: row for row in data.catalogue_rows if row.product_name is not None
    }
    labels = {
        line_no: row.category_name
        for line_no, row in named_rows.items()
        if row.category_name not in (None, "Other")
    }
    training_labels = {
        line_no: label for line_no, label in labels.items() if line_no % 5
    }
    expected = [
        (line_no, row.product_name, line_no in labels)
        for line_no, row in named_rows.items()
        if line_no not in training_labels
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert {row.suggested_category for row in rows} <= (
        set(training_labels.values()) or {None}
    )
    assert all(
        0 <= row.confidence <= 1 if training_labels else row.confidence is None
        for row in rows
    )
    assert len({(row.product_name, *row[3:]) for row in rows}) == len(
        {row.product_name for row in rows}
    )
    if len(training_labels) >= 500:
        accuracy = mean(
            row.suggested_category == labels[row.line_no]
            for row in rows
            if row.held_out
        )
        assert accuracy >= (0.75 if len(training_labels) >= 5000 else 0.65)


def match_scoring(data, rows):
    labelled_reviews = [
        review for review in data.match_reviews if review.same_product is not None
    ]
    labels = {
        review[1:3]: (review.same_product, review.review_id % 5 == 0)
        for review in labelled_reviews
    }
    pairs = [(sku, url) for sku in data.entries for url in data.hits(sku)]
    assert sorted(row[:4] for row in rows) == sorted(
        (*pair, *labels.get(pair, (None, False))) for pair in pairs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    n_training = sum(row.verdict is not None and not row.held_out for row in rows)
    if n_training >= 500:
        held_out = group((row for row in rows if row.held_out), lambda row: row.verdict)
        auc_terms = [
            (pos.score > neg.score) + (pos.score == neg.score) / 2
            for pos in held_out[True]
            for neg in held_out[False]
        ]
        assert mean(auc_terms) >= (0.8 if n_training >= 5000 else 0.75)


def competitor_price_estimate(data, rows):
    entries = {
        sku: entry
        for sku, entry in data.entries.items()
        if above_zero(entry.list_price)
    }
    expected = [
        (sku, site, entry.line_no % 5 == 0, data.offer(site, sku) or None)
        for sku, entry in entries.items()
        for site in data.sites
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 < row.estimate < math.inf for row in rows)
    splits = group((row for row in rows if row.seen_price), lambda row: row.held_out)
    if len(splits.get(False, [])) >= 500:
        model_error = median(
            abs(row.estimate / row.seen_price - 1) for row in splits[True]
        )
        baseline_error = median(
            abs(float(entries[row.oemsku].list_price) / row.seen_price - 1)
            for row in splits[True]
        )
        assert model_error <= 0.7 * baseline_error


def price_place_learning(data, rows):
    assert len({row.url for row in rows}) == len(rows)
    for row in rows:
        assert data.rival.current[row.url].fetch_id == row.fetch_id
        assert data.rival.pages[row.url].price is None and row.price > 0


def product_master_resolution(data, rows):
    items = [
        page
        for page in data.rival.pages.values()
        if {page["item_title"], *page.identifiers} != {None}
    ]
    assert len({row.master_id for row in rows}) == len(rows)
    assert sum(row.n_lines for row in rows) == len(data.price_list)
    assert sum(row.n_shop_products for row in rows) == len(data.records)
    assert sum(row.n_competitor_items for row in rows) == len(items)
