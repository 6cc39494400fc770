"""Reference implementations that compute the expected rows of the competitor page jobs."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, count, pairwise, takewhile
from statistics import median

from tests.brute_force.pages import amount, product_number, stripped
from tests.brute_force.tables import (
    above_zero,
    normalize_code,
    group,
    parse_fetch,
    term,
    extract_word_set,
)


def competitor_offers(data):
    for sku in data.entries:
        for site in data.sites:
            url = data.search_url(site, sku)
            price = data.offer(site, sku)
            fetch = data.rival.current.get(url)
            price_text = data.rival_field(url, "tag_price")
            price_status = (
                "no_tag"
                if price_text is None
                else "bad_price" if price is None else "priced"
            )
            yield sku, site, url, fetch and fetch.fetched_at, price, data.rival.missing(
                url
            ) or price_status


def full_price_comparison(data):
    for line in data.price_list:
        yield *line, *(
            None if line.oemsku is None else data.offer(site, line.oemsku)
            for site in sorted(data.sites)
        )


def misread_prices(data):
    for url, fetch in data.rival.current.items():
        texts = (
            parse_fetch(fetch)[field]
            for field in ("lookup_price", "item_price", "tag_price")
        )
        price_text = next((text for text in texts if text is not None), "")
        groups, separators = re.findall("[0-9]+", price_text), re.split(
            "[0-9]+", price_text
        )
        cents = (
            groups.pop()
            if len(groups) > 1 and len(groups[-1]) < 3 and separators[-2] in (".", ",")
            else ""
        )
        valid_grouping = len(groups) == 1 or (
            groups and len(groups[0]) <= 3 and {len(part) for part in groups[1:]} == {3}
        )
        if (
            valid_grouping
            and set(separators[1:-1]) <= set(" \xa0.,'")
            and not separators[0].endswith((".", ","))
        ):
            corrected = float(f"{''.join(groups)}.{cents}")
            if corrected != parse_fetch(fetch).price:
                yield url, fetch.site, price_text.strip(), parse_fetch(
                    fetch
                ).price, corrected


def price_position(data):
    for sku, entry in data.entries.items():
        if above_zero(entry.list_price):
            list_price, offers = float(entry.list_price), data.offers(sku)
            prices = [price for price, _ in offers]
            stats = offers and (
                *offers[0],
                median(prices),
                list_price / prices[0],
                1 + sum(price < list_price for price in prices),
            )
            yield sku, entry.brand, entry.list_price, len(offers), *(
                stats or (None,) * 5
            )


def offer_outliers(data):
    for sku in data.entries:
        offers = data.offers(sku)
        for price, site in offers if len(offers) >= 3 else []:
            median_price = median(price for price, _ in offers)
            if not median_price / 2 <= price <= median_price * 2:
                yield sku, site, price, median_price, len(offers), (
                    "high" if price > median_price else "low"
                )


def repricing_to_99(data):
    for sku, entry in data.entries.items():
        min_offer = min(data.offers(sku), default=[None])[0]
        if (
            above_zero(entry.unit_cost)
            and None not in (min_offer, entry.list_price)
            and min_offer < float(entry.list_price)
        ):
            candidates = (
                integer_part + Decimal("0.99")
                for integer_part in count(int(entry.unit_cost))
            )
            floor_price = next(candidates)
            new_price = max(
                [
                    floor_price,
                    *takewhile(lambda price: float(price) < min_offer, candidates),
                ]
            )
            yield sku, entry.unit_cost, entry.list_price, min_offer, new_price, float(
                new_price
            ) < min_offer


def brand_price_index(data):
    priced_entries = [
        entry
        for entry in data.entries.values()
        if entry.brand is not None and above_zero(entry.list_price)
    ]
    for brand, entries in group(priced_entries, lambda entry: entry.brand).items():
        for site in data.sites:
            pairs = [
                (data.offer(site, entry.oemsku), float(entry.list_price))
                for entry in entries
            ]
            pairs = [pair for pair in pairs if above_zero(pair[0])]
            price_index = (
                median(offer / list_price for offer, list_price in pairs)
                if pairs
                else None
            )
            n_cheaper = sum(offer < list_price for offer, list_price in pairs)
            yield brand, site, len(entries), len(pairs), n_cheaper, len(pairs) / len(
                entries
            ), price_index


def site_pair_comparison(data):
    site_prices = [
        {site: price for price, site in data.offers(sku)}
        for sku in set(map(term, data.entries))
    ]
    for sites in combinations(sorted(data.sites), 2):
        pairs = [
            (prices[sites[0]], prices[sites[1]])
            for prices in site_prices
            if set(sites) <= set(prices)
        ]
        if pairs:
            cheaper_counts = sum(a < b for a, b in pairs), sum(b < a for a, b in pairs)
            yield *sites, len(pairs), *cheaper_counts, median(a / b for a, b in pairs)


def lookup_price_upsert(data):
    stored_prices = {
        row.product_number: amount(row.new_price) for row in data.lookup_rows
    }
    for number in {
        *stored_prices,
        *(row.product_number for row in data.product_rows),
    } - {None, ""}:
        url = data.lookup_url(number)
        old_price = stored_prices.get(number)
        new_price = amount(data.rival_field(url, "lookup_price"))
        if url in data.rival.by_url and data.rival.by_url[url][-1].status == 404:
            if number in stored_prices:
                yield number, old_price, None, "deleted"
        elif new_price is not None and new_price != old_price:
            yield number, old_price, new_price, (
                "updated" if number in stored_prices else "inserted"
            )
        elif number in stored_prices:
            yield number, old_price, old_price, "unchanged"


def _group_priced_fetches_by_url(data):
    return group(
        (fetch for fetch in data.rival.good if above_zero(parse_fetch(fetch).price)),
        lambda fetch: fetch.url,
    )


def competitor_price_changes(data):
    for url, history in _group_priced_fetches_by_url(data).items():
        for previous, fetch in pairwise(history):
            old = parse_fetch(previous).price
            new = parse_fetch(fetch).price
            if old != new:
                yield fetch.fetch_id, fetch.site, url, previous.fetched_at, fetch.fetched_at, old, new, new / old


def stream_latest_competitor_price(data):
    for url, (*_, fetch) in _group_priced_fetches_by_url(data).items():
        yield url, fetch.site, fetch.fetch_id, fetch.fetched_at, parse_fetch(
            fetch
        ).price


def _group_tag_prices_by_url(data):
    """Return ``(fetch, price)`` pairs grouped by URL, for successful fetches with a positive tag price."""
    tag_prices = [
        (fetch, amount(parse_fetch(fetch)["tag_price"])) for fetch in data.rival.good
    ]
    return defaultdict(
        list,
        group(
            (pair for pair in tag_prices if above_zero(pair[1])),
            lambda pair: pair[0].url,
        ),
    )


def price_gap_as_of(data):
    shop_prices = defaultdict(list)
    for fetch in data.shop.good:
        number, price = product_number(fetch.url), amount(
            parse_fetch(fetch).product_fields[1]
        )
        for site in data.sites if number and above_zero(price) else []:
            shop_prices[data.search_url(site, number)].append((price, fetch.fetched_at))
    for url, fetches in _group_tag_prices_by_url(data).items():
        for fetch, price in fetches if url in shop_prices else []:
            history = [
                (*record, price / record[0])
                for record in shop_prices[url]
                if record[1] <= fetch.fetched_at
            ]
            yield fetch.fetch_id, fetch.site, fetch.fetched_at, price, *(
                history[-1] if history else (None,) * 3
            )


def daily_lowest_price(data):
    prices_by_url = _group_tag_prices_by_url(data)
    for sku in data.entries:
        prices_by_day = defaultdict(dict)
        for site in data.sites:
            for fetch, price in prices_by_url[data.search_url(site, sku)]:
                for day_offset in range(7):
                    prices_by_day[fetch.fetched_at.date() + timedelta(day_offset)][
                        site
                    ] = price
        for day, prices in prices_by_day.items():
            if day <= data.rival.fetches[-1].fetched_at.date():
                yield sku, day, len(prices), *min(
                    (price, site) for site, price in prices.items()
                )


def stream_undercut_alerts(data):
    prices_by_url = _group_tag_prices_by_url(data)
    for sku, entry in data.entries.items():
        for fetch, price in (
            pair
            for site in data.sites
            for pair in prices_by_url[data.search_url(site, sku)]
        ):
            if price < float(entry.list_price or 0):
                below_cost = price < float(entry.unit_cost or 0)
                yield fetch.fetch_id, sku, fetch.site, fetch.fetched_at, price, entry.list_price, below_cost


def site_profile_extraction(data):
    for url, fetch in data.rival.current.items():
        for field, value in parse_fetch(fetch).fields.items():
            if stripped(value):
                yield url, field, stripped(value), fetch.site, fetch.fetch_id


def price_extraction_drift(data):
    daily_fetches = group(
        data.rival.good, lambda fetch: (fetch.site, fetch.fetched_at.date())
    )
    has_price = {
        key: [parse_fetch(fetch).price is not None for fetch in fetches]
        for key, fetches in daily_fetches.items()
    }
    for (site, day), flags in has_price.items():
        prior_flags = [
            flag
            for day_offset in range(1, 8)
            for flag in has_price.get((site, day - timedelta(day_offset)), [])
        ]
        rate = sum(flags) / len(flags)
        baseline = sum(prior_flags) / len(prior_flags) if prior_flags else None
        yield site, day, len(flags), sum(
            flags
        ), rate, baseline, baseline is not None and rate < baseline / 2


def search_result_completeness(data):
    def parse_count(text):
        digits = (text or "").strip().replace(",", "")
        return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None

    for url, page in data.rival.pages.items():
        if page.result_lists:
            n_shown = parse_count(page["shown_counter"])
            n_total = parse_count(page["total_counter"])
            yield url, n_shown, n_total, len(page.result_links), (
                None if None in (n_shown, n_total) else n_shown >= n_total
            )


def reject_counts_by_stage(data):
    lookup_urls = {
        data.lookup_url(row.product_number)
        for row in data.product_rows
        if row.product_number
    }
    search_urls = {
        data.search_url(site, sku) for site in data.sites for sku in data.entries
    }
    reject_counts = Counter()
    for stage, urls, log, get_price_text in (
        ("detail", data.listings, data.shop, lambda page: page.product_fields[1]),
        ("lookup", lookup_urls, data.rival, lambda page: page["lookup_price"]),
        ("search", search_urls, data.rival, lambda page: page["tag_price"]),
    ):
        for url in urls:
            if log.missing(url):
                reject_counts[stage, log.missing(url)] += 1
            elif amount(text := get_price_text(log.pages[url])) is None:
                reject_counts[stage, "bad_price" if stripped(text) else "no_price"] += 1
    return [(*key, n_urls) for key, n_urls in reject_counts.items()]


def redirect_resolution(data):
    latest_fetches = [history[-1] for history in data.rival.by_url.values()]
    redirects = {
        f.url: f.redirect_to
        for f in latest_fetches
        if f.status in range(300, 400) and f.redirect_to is not None
    }
    for url in redirects:
        target, visited = url, set()
        while target in redirects and target not in visited:
            visited.add(target)
            target = redirects[target]
        page = data.rival.pages.get(target)
        if target in visited:
            yield url, None, None, "loop", None
        else:
            yield url, target, len(visited), (
                "page" if page else "dead"
            ), page and page.price


def competitor_sku_match(data):
    for sku in data.entries:
        for url, item in data.hits(sku).items():
            item_fields = (
                (item["item_title"], item["item_price"])
                if sku in item.identifiers
                else (None, None)
            )
            yield sku, url, sku in item.identifiers, *item.identifiers, *item_fields


def unmatched_recovery(data):
    for sku in data.entries:
        match_key = normalize_code(sku).lstrip("0")
        for url, item in data.hits(sku).items():
            matched_fields = [
                name
                for name in ("sku_id", "part_no")
                if normalize_code(item[name]).lstrip("0") == match_key
            ]
            if (
                matched_fields
                and sku not in item.identifiers
                and re.search("[0-9]", match_key)
            ):
                yield sku, url, matched_fields[0], item[matched_fields[0]], amount(
                    item["item_price"]
                )


def match_funnel_by_brand(data):
    for brand, skus in group(data.entries, lambda sku: data.entries[sku].brand).items():
        n_searched = sum(data.raw_search_url(sku) in data.rival.pages for sku in skus)
        match_counts = [
            sum(sku in item.identifiers for item in data.hits(sku).values())
            for sku in skus
            if data.hits(sku)
        ]
        n_matched = sum(n >= 1 for n in match_counts)
        n_ambiguous = sum(n >= 2 for n in match_counts)
        yield brand, len(skus), n_searched, len(match_counts), n_matched, n_ambiguous, (
            n_matched / n_searched if n_searched else None
        )


def stream_sku_match(data):
    fetches_by_url = defaultdict(list, group(data.rival.good, lambda fetch: fetch.url))
    confirmed_at = {
        (sku, f.url): f.fetched_at
        for f in reversed(data.rival.good)
        for sku in parse_fetch(f).identifiers
    }
    for sku in data.entries:
        searches = fetches_by_url[data.raw_search_url(sku)]
        listed_at = {
            url: f.fetched_at
            for f in reversed(searches)
            for _, url in parse_fetch(f).result_links
        }
        yield from (
            (sku, url, ts, confirmed_at[sku, url])
            for url, ts in listed_at.items()
            if (sku, url) in confirmed_at
        )


def is_one_edit(a, b):
    if min(len(a), len(b)) > 4 and a[:2] != b[:2] and a[-2:] != b[-2:]:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def sku_typo_candidates(data):
    items = [
        (url, page["part_no"], normalize_code(page["part_no"]))
        for url, page in data.rival.pages.items()
    ]
    items = [item for item in items if len(item[2]) >= 6]
    for sku in data.entries:
        if len(sku_code := normalize_code(sku)) >= 6:
            yield from (
                (sku, url, part_no)
                for url, part_no, part_code in items
                if is_one_edit(sku_code, part_code)
            )


def title_match(data):
    lines = [(line, extract_word_set(line.description)) for line in data.price_list]
    for url, page in data.rival.pages.items():
        if title_words := extract_word_set(page["item_title"]):
            scored = [
                (len(title_words & words) / len(title_words | words), line)
                for line, words in lines
                if title_words & words
            ]
            max_score = max((score for score, _ in scored), default=0)
            best_matches = [line for score, line in scored if score == max_score]
            if max_score >= 0.6:
                yield url, best_matches[0].line_no, best_matches[
                    0
                ].oemsku, max_score, len(best_matches)


def part_number_clusters(data):
    clusters = {}
    for page in data.rival.pages.values():
        codes = {
            normalize_code(text)
            for text in page.identifiers
            if re.search("[0-9]", normalize_code(text))
        }
        merged = codes.union(*(clusters.get(member, ()) for member in codes))
        clusters |= dict.fromkeys(merged, merged)
    return [
        (member, min(cluster), len(cluster)) for member, cluster in clusters.items()
    ]


def result_csv_export(data):
    rows = [("products", row[1:]) for row in data.product_rows] + [
        ("lookups", row[1:]) for row in data.lookup_rows
    ]
    for sku, url, matched, part_no, sku_id, name, price in competitor_sku_match(data):
        rows.append(
            ("matched", (name, sku, price, url))
            if matched
            else ("unmatched", (sku, part_no, sku_id, url))
        )
    return [(name, [cell or "" for cell in cells]) for name, cells in rows]


def competitor_price_consolidation(data):
    def get_cheapest_offer(source, field, urls):
        prices = [(amount(data.rival_field(url, field)), url) for url in urls]
        fetches = data.rival.current
        candidates = [
            (price, source, url, fetches[url].fetched_at)
            for price, url in prices
            if above_zero(price)
        ]
        return min(candidates, default=None)

    for sku in data.entries:
        matched_urls = [
            url for url, item in data.hits(sku).items() if sku in item.identifiers
        ]
        direct_offers = {
            "elm": get_cheapest_offer("lookup", "lookup_price", [data.lookup_url(sku)]),
            "birch": get_cheapest_offer("item", "item_price", matched_urls),
        }
        for site in data.sites:
            offers = get_cheapest_offer(
                "search", "tag_price", [data.search_url(site, sku)]
            ), direct_offers.get(site)
            if any(offers):
                yield sku, site, *(offers[1] or offers[0]), *(
                    offer and offer[0] for offer in offers
                )


def competitor_range_gaps(data):
    clusters = {member: cluster for member, cluster, _ in part_number_clusters(data)}
    shop_numbers = [*data.entries, *(row.product_number for row in data.product_rows)]
    shop_clusters = {clusters.get(normalize_code(number)) for number in shop_numbers}
    listings_by_cluster = defaultdict(list)
    for url, page in data.rival.pages.items():
        for cluster in (
            {clusters.get(normalize_code(text)) for text in page.identifiers}
            - {None}
            - shop_clusters
        ):
            listings_by_cluster[cluster].append(
                (amount(page["item_price"]) or None, url, stripped(page["item_title"]))
            )
    for cluster, listings in listings_by_cluster.items():
        yield cluster, len(listings), *min(
            [listing for listing in listings if listing[0]] or listings
        )
