"""Reference implementations that compute the expected rows for jobs on the shop's own pages and tables."""

import re
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from itertools import combinations, count, groupby
from types import SimpleNamespace

from tests.brute_force.pages import amount, host, product_number
from tests.brute_force.tables import (
    FetchLog,
    above_zero,
    answered,
    is_in_stock,
    parse_csv_records,
    group,
    parse_fetch,
    term,
    extract_word_set,
)


def category_tree(data):
    pages, rows = data.shop.pages, set()
    for home_url in (url for url in pages if url.endswith("/store/")):
        for category, url in pages[home_url].category_links:
            subcategories = (
                [("Other", url)]
                if category == "Other"
                else url in pages and pages[url].sub_category_links
            )
            rows |= {
                (home_url, category, *link) for link in subcategories or [(None, None)]
            }
    return rows


def _page_urls(data, listing_url):
    n_pages = (
        data.shop.pages[listing_url].page_count if listing_url in data.shop.pages else 0
    )
    return (
        [listing_url]
        if n_pages == 1
        else [f"{listing_url}&page={i + 1}" for i in range(n_pages)]
    )


def listing_page_frontier(data):
    for listing_url in {row[3] for row in category_tree(data)}:
        urls = _page_urls(data, listing_url)
        for page_no, url in enumerate(urls, 1):
            page = data.shop.pages.get(url)
            yield listing_url, page_no, len(urls), url, page is not None, page and len(
                page.product_links
            )


def listing_page_gaps(data):
    for (listing_url, is_fetched), run in groupby(
        listing_page_frontier(data), lambda row: (row[0], row[4])
    ):
        if not is_fetched:
            pages = list(run)
            yield listing_url, pages[0][2], pages[0][1], pages[-1][1], pages[0][3]


def catalogue_discovery(data):
    for *category_path, url in {
        (*row[1:3], url)
        for row in category_tree(data)
        for url in _page_urls(data, row[3])
    }:
        for link in (
            data.shop.pages[url].product_links if url in data.shop.pages else []
        ):
            yield *category_path, *link


def catalogue_changes(data):
    old = group(
        (row[1:] for row in data.catalogue_rows if row.url is not None),
        lambda row: row[3],
    )
    new = group(catalogue_discovery(data), lambda row: row[3])
    for url in {*old, *new}:
        names = [{row[2] for row in side.get(url, [])} - {None} for side in (old, new)]
        category_paths = [
            {row[:2] for row in side.get(url, []) if None not in row[:2]}
            for side in (old, new)
        ]
        min_names = [min(side, default=None) for side in names]
        if url not in old or url not in new:
            yield url, "added" if url in new else "removed", False, False, *min_names
        elif names[0] != names[1] or category_paths[0] != category_paths[1]:
            yield url, "changed", names[0] != names[1], category_paths[
                0
            ] != category_paths[1], *min_names


def _get_product_page_fetches(data):
    return {
        url: fetch
        for url, fetch in data.shop.current.items()
        if parse_fetch(fetch).product_fields != (None,) * 4
    }


def unlisted_products(data):
    def get_product_key(url):
        path, _, query = url.partition("#")[0].partition("?")
        return host(url), product_number(url) or (
            path,
            *sorted(filter(None, query.split("&"))),
        )

    listed_keys = {get_product_key(row[3]) for row in catalogue_discovery(data)}
    for key, fetches in group(
        _get_product_page_fetches(data).values(), lambda f: get_product_key(f.url)
    ).items():
        if key not in listed_keys and key[0] in {
            hostname for hostname, _ in listed_keys
        }:
            fetch = max(fetches, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id))
            _, price, _, stock_status = parse_fetch(fetch).product_fields
            yield fetch.url, product_number(fetch.url), fetch.fetched_at, amount(
                price
            ), is_in_stock(stock_status)


def storefront_price_conflicts(data):
    fetches = sorted(
        data.shop.current.values(), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
    )
    observations = [
        (product_number(f.url), host(f.url), amount(parse_fetch(f).product_fields[1]))
        for f in fetches
    ]
    latest = {
        (number, hostname): price
        for number, hostname, price in observations
        if number and above_zero(price)
    }
    for number, keys in group(latest, lambda key: key[0]).items():
        prices = sorted((latest[key], key[1]) for key in keys)
        if prices[0][0] != prices[-1][0]:
            yield number, len(prices), *prices[0], *prices[-1], prices[-1][0] / prices[
                0
            ][0]


def _build_product_row(data, listing, url):
    return *listing, product_number(url), *data.shop.pages[url].product_fields, url


def product_detail_scrape(data):
    urls = data.listings.keys() & data.shop.pages.keys() - data.records.keys()
    return [_build_product_row(data, data.listings[url], url) for url in urls]


def catalogue_to_competitor_run(data):
    for url, rows in group(catalogue_discovery(data), lambda row: row[3]).items():
        if url in data.shop.pages:
            rival_price = data.rival_field(
                data.lookup_url(product_number(url)), "lookup_price"
            )
            yield *_build_product_row(data, min(rows)[:3], url), (
                rival_price if product_number(url) else None
            )


def scrape_progress_by_category(data):
    valid_rows = {
        (*row[1:3], row.url)
        for row in data.catalogue_rows
        if None not in (*row[1:3], row.url)
    }
    for category_path, rows in group(valid_rows, lambda row: row[:2]).items():
        n_scraped = sum(url in data.records for *_, url in rows)
        n_ready = sum(
            url not in data.records and url in data.shop.pages for *_, url in rows
        )
        yield *category_path, len(rows), n_scraped, n_ready, len(
            rows
        ) - n_scraped - n_ready, n_scraped / len(rows)


def product_store_refresh(data):
    for url in {*data.records, *data.listings}:
        record = data.records.get(url)
        fields = (
            data.shop.pages[url].product_fields
            if url in data.shop.pages
            else (None,) * 4
        )
        has_product_fields = fields != (None,) * 4
        if record and has_product_fields and fields != record[5:9]:
            yield *record[1:5], *fields, url, "updated"
        elif record:
            yield *record[1:], "unchanged"
        elif has_product_fields:
            yield *_build_product_row(data, data.listings[url], url), "inserted"


def product_number_audit(data):
    for row in data.product_rows:
        stored = row.product_number
        if row.url is not None and stored != (parsed := product_number(row.url)):
            numeric_match = stored and re.fullmatch("[0-9]+", parsed)
            numeric_match = numeric_match and stored.removesuffix(".0").lstrip(
                "0"
            ) == parsed.lstrip("0")
            yield row.line_no, row.url, stored, parsed, (
                "numeric" if numeric_match else "other" if stored else "missing"
            )


def _group_consecutive_runs(fetches, key_fn, value_fn):
    """Yield (key, value, run number, fetches, next run's start time) for each run of equal values per key."""
    for key, history in group(fetches, key_fn).items():
        runs = [(value, list(run)) for value, run in groupby(history, value_fn)]
        for run_no, (value, run) in enumerate(runs, 1):
            yield key, value, run_no, run, (
                runs[run_no][1][0].fetched_at if run_no < len(runs) else None
            )


def product_price_history(data):
    def parse_prices(fetch):
        return tuple(map(amount, parse_fetch(fetch).product_fields[:3]))

    priced_fetches = [
        fetch for fetch in data.shop.good if parse_prices(fetch) != (None,) * 3
    ]
    for url, prices, version, run, valid_to in _group_consecutive_runs(
        priced_fetches, lambda f: f.url, parse_prices
    ):
        yield url, version, *prices, run[0].fetched_at, valid_to, len(run)


def stock_out_spells(data):
    fetches = [
        fetch
        for fetch in data.shop.good
        if parse_fetch(fetch).product_fields != (None,) * 4
    ]
    for url, in_stock, _, run, ended_at in _group_consecutive_runs(
        fetches,
        lambda f: f.url,
        lambda f: is_in_stock(parse_fetch(f).product_fields[3]),
    ):
        if not in_stock:
            yield url, run[0].fetch_id, run[0].fetched_at, ended_at, len(run)


def login_failure_episodes(data):
    fetches = filter(answered, data.shop.fetches)
    for hostname, failed, _, run, ended_at in _group_consecutive_runs(
        fetches, lambda f: host(f.url), lambda f: parse_fetch(f).login_failed
    ):
        if failed:
            n_urls = len({fetch.url for fetch in run})
            yield hostname, run[0].fetch_id, run[0].fetched_at, run[-1].fetched_at, len(
                run
            ), n_urls, ended_at is not None


def broken_link_report(data):
    pages = data.shop.pages
    links = [
        (dst, src)
        for src in pages
        for dst in pages[src].targets
        if host(dst) == host(src) and dst not in pages
    ]
    for url, inlinks in group(links, lambda link: link[0]).items():
        attempts = data.shop.by_url.get(url, [])
        yield url, len(inlinks), min(inlinks)[1], len(attempts), (
            attempts[-1].status if attempts else None
        )


def crawl_depth(data):
    pages = data.shop.pages
    visited = {url: (0, None) for url in pages if url.endswith("/store/")}
    frontier = list(visited)
    while frontier:
        parents, frontier = sorted(frontier), []
        for parent in parents:
            for url in pages[parent].targets:
                if url in pages and url not in visited:
                    visited[url] = visited[parent][0] + 1, parent
                    frontier.append(url)
    return [(url, *visited.get(url, (None, None))) for url in pages]


def page_priority(data):
    pages = data.shop.pages
    successors = {
        url: [dst for dst in pages[url].targets if dst in pages and dst != url]
        for url in pages
    }
    scores = {url: 1 / len(pages) for url in pages}
    for _ in range(20):
        dangling_mass = sum(scores[url] for url in pages if not successors[url])
        contributions = Counter()
        for url, targets in successors.items():
            for target in targets:
                contributions[target] += scores[url] / len(targets)
        scores = {
            url: (0.15 + 0.85 * dangling_mass) / len(pages) + 0.85 * contributions[url]
            for url in pages
        }
    in_degree = Counter(url for targets in successors.values() for url in targets)
    return [(url, scores[url], in_degree[url]) for url in pages]


def stream_listing_products(data):
    for fetch in data.shop.good:
        for position, link in enumerate(parse_fetch(fetch).product_links, 1):
            yield fetch.fetch_id, position, fetch.url, fetch.fetched_at, *link


def stream_link_frontier(data):
    first_seen = {
        url: f
        for f in reversed(data.shop.good)
        for url in parse_fetch(f).targets
        if host(url) == host(f.url)
    }
    return [
        (url, fetch.fetched_at, fetch.url, url in data.shop.pages)
        for url, fetch in first_seen.items()
    ]


def catalogue_file_load(data):
    for file in data.catalogue_files:
        for record in parse_csv_records(file.body, "latin-1")[1]:
            if len(record) == 4 and record[3]:
                yield file.file_id, *record


def _parse_price(text):
    return (
        Decimal(text)
        if re.fullmatch(r"[0-9]{1,8}(\.[0-9]{1,2})?", text or "")
        else None
    )


def price_file_load(data):
    for file in data.price_files:
        header, records = parse_csv_records(file.body, "utf-8-sig")
        for record in (record for record in records if len(record) == len(header)):
            columns = "BRAND", "OEMSKU", "DESCRIPTION", "COST", "PRICE"
            *text_fields, cost, price = (
                record[header.index(name)] if name in header else None
                for name in columns
            )
            if text_fields[1]:
                yield file.file_id, file.received_at, *text_fields, _parse_price(
                    cost
                ), _parse_price(price)


def price_list_upsert(data):
    target = {line[1:3]: line[3:] for line in data.price_list if None not in line[1:3]}
    source_rows = sorted(price_file_load(data), key=lambda row: (row[1], row[0]))
    updates = {
        row[2:4]: (row[0], row[4:])
        for row in source_rows
        if None not in (*row[2:4], row[6])
    }
    for key in {*target, *updates}:
        old, (file_id, incoming) = target.get(key, (None,) * 3), updates.get(
            key, (None, (None,) * 3)
        )
        new = tuple(
            old_value if value is None else value
            for value, old_value in zip(incoming, old)
        )
        yield *key, *new, file_id, (
            "inserted"
            if key not in target
            else "unchanged" if new == old else "updated"
        )


def price_list_reconciliation(data):
    entries_by_key = group(data.entries.values(), lambda entry: term(entry.oemsku))
    records_by_key = group(
        data.records.values(), lambda record: term(record.product_number or "")
    )
    for key in {*entries_by_key, *records_by_key} - {""}:
        entries, records = entries_by_key.get(key, []), records_by_key.get(key, [])
        list_price = min(
            filter(above_zero, (entry.list_price for entry in entries)), default=None
        )
        shop_price = min(
            filter(above_zero, (amount(record.our_price) for record in records)),
            default=None,
        )
        if not (entries and records):
            outcome = "list_only" if entries else "shop_only"
        else:
            outcome = (
                "unpriced"
                if None in (list_price, shop_price)
                else (
                    "same_price" if float(list_price) == shop_price else "price_differs"
                )
            )
        yield key, len(entries), len(records), list_price, shop_price, outcome


def near_duplicate_descriptions(data):
    first_lines = {line.description: line.line_no for line in reversed(data.price_list)}
    word_sets = sorted(
        (line_no, extract_word_set(text))
        for text, line_no in first_lines.items()
        if extract_word_set(text)
    )
    for (line_a, words_a), (line_b, words_b) in combinations(word_sets, 2):
        n_shared = len(words_a & words_b)
        if 10 * n_shared >= 7 * (len(words_a) + len(words_b) - n_shared):
            yield line_a, line_b, n_shared / len(words_a | words_b)


def _build_display_name(description, sku, counts):
    if description is None or counts[description] == 1:
        return description
    return None if sku is None else f"{description} - {sku}"


def price_file_naming(data):
    for file in data.price_files:
        header, records = parse_csv_records(file.body, "utf-8-sig")
        if {"DESCRIPTION", "OEMSKU"} <= set(header):
            description_idx, sku_idx = header.index("DESCRIPTION"), header.index(
                "OEMSKU"
            )
            valid_records = {
                row_no: record
                for row_no, record in enumerate(records, 1)
                if len(record) == len(header)
            }
            counts = Counter(
                record[description_idx] for record in valid_records.values()
            )
            for row_no, record in valid_records.items():
                csv_rows = (
                    [cell or "" for cell in cells] for cells in (header, record)
                )
                yield file.file_id, row_no, *csv_rows, _build_display_name(
                    record[description_idx], record[sku_idx], counts
                )


def price_list_publication_run(data):
    merged = [row[:5] for row in price_list_upsert(data)]
    counts = Counter(row[2] for row in merged)
    for brand, sku, description, cost, price in merged:
        min_offer, final_price = min(data.offers(sku), default=[None])[0], price
        repriced = (
            above_zero(cost)
            and None not in (min_offer, price)
            and min_offer < float(price)
        )
        if repriced:
            candidates = [
                base + Decimal("0.99")
                for base in range(int(cost), max(int(cost), int(min_offer)) + 1)
            ]
            final_price = max(
                candidates[:1]
                + [
                    candidate
                    for candidate in candidates
                    if float(candidate) < min_offer
                ]
            )
        yield brand, sku, description, cost, price, min_offer, repriced, final_price, _build_display_name(
            description, sku, counts
        )


def detail_scrape_saved_batches(data):
    def count_by_category(rows):
        return Counter(
            {(None, None): len(rows)}
            | Counter(row[:2] for row in rows if None not in row[:2])
        )

    listed_urls = dict.fromkeys(
        row.url for row in data.catalogue_rows if row.url is not None
    )
    pending = [url for url in listed_urls if url not in data.records]
    totals = count_by_category([row[1:] for row in data.product_rows])
    batch_size = max(-(-len(pending) // 4), 1)
    yield from ((0, *category_path, n, 0) for category_path, n in totals.items())
    for batch_no, start in enumerate(range(0, len(pending), batch_size), 1):
        added = count_by_category(
            [
                data.listings[url]
                for url in pending[start : start + batch_size]
                if url in data.shop.pages
            ]
        )
        totals.update(added)
        yield from (
            (batch_no, *category_path, n, added[category_path])
            for category_path, n in totals.items()
        )


def _simulate_scrape_runs(data, cutoffs):
    stored_urls = set(data.records)
    for run_no, cutoff in enumerate(
        [*cutoffs, datetime.max.replace(tzinfo=timezone.utc)], 1
    ):
        snapshot = SimpleNamespace(
            shop=FetchLog(
                [f for f in data.shop_pages if f.fetched_at < cutoff], has_login=True
            )
        )
        for url, rows in group(
            catalogue_discovery(snapshot), lambda row: row[3]
        ).items():
            if url in snapshot.shop.pages and url not in stored_urls:
                stored_urls.add(url)
                yield run_no, *_build_product_row(snapshot, min(rows)[:3], url)


def shop_scrape_run(data):
    return _simulate_scrape_runs(data, [])


def recurring_shop_scrape(data):
    return _simulate_scrape_runs(
        data, [datetime(2025, 3, day, tzinfo=timezone.utc) for day in (17, 24)]
    )


def stream_catalogue_details(data):
    for *values, url in product_detail_scrape(data):
        yield url, *values[:4], data.shop.current[url].fetch_id, *values[4:]


def page_field_store(data):
    rival_fields = (
        "tag_price",
        "lookup_price",
        "item_title",
        "item_price",
        "part_no",
        "sku_id",
    )
    for source, log in (("shop", data.shop), ("rival", data.rival)):
        good_fetches = set(log.good)
        for fetch in log.fetches:
            fields, links = [None] * 10, []
            if fetch in good_fetches and source == "shop":
                fields[:4], links = (
                    parse_fetch(fetch).product_fields,
                    parse_fetch(fetch).product_links,
                )
            elif fetch in good_fetches:
                fields[4:], links = [
                    parse_fetch(fetch)[field] for field in rival_fields
                ], parse_fetch(fetch).result_links
            metadata = fetch.fetch_id, fetch.url, fetch.fetched_at, fetch.status
            yield source, *metadata, fetch in good_fetches, log.current.get(
                fetch.url
            ) == fetch, *fields, [url for _, url in links]


def price_list_without_discontinued(data):
    active_fetches = {
        fetch
        for fetch in data.shop.good
        if parse_fetch(fetch).product_fields != (None,) * 4
    }
    relevant_fetches = [
        f
        for f in data.shop.fetches
        if product_number(f.url) and (f.status == 404 or f in active_fetches)
    ]
    fetches_by_product = group(
        relevant_fetches, lambda fetch: product_number(fetch.url)
    )
    for line in data.price_list:
        fetches = fetches_by_product.get(line.oemsku, [])
        removed_flags = {
            host(fetch.url): fetch not in active_fetches for fetch in fetches
        }.values()
        state = (
            "unknown"
            if not removed_flags
            else "discontinued" if all(removed_flags) else "active"
        )
        removed_at = None
        for fetch in fetches if state == "discontinued" else []:
            removed_at = (
                None if fetch in active_fetches else removed_at or fetch.fetched_at
            )
        yield *line, len(removed_flags), sum(removed_flags), state, removed_at


def make_names_unique(names):
    """Append the lowest unused numeric suffix to each duplicate name, preserving order."""
    used_names, seen, result = set(names), set(), []
    for name in names:
        if name is not None and name in seen:
            name = next(
                candidate
                for suffix in count(2)
                if (candidate := f"{name} ({suffix})") not in used_names
            )
            used_names.add(name)
        seen.add(name)
        result.append(name)
    return result


def distinct_product_names(data):
    rows = [
        [line.description, line.oemsku or "", line.brand or ""]
        for line in data.price_list
    ]
    changed = True
    while changed:
        changed = False
        for name, group_rows in group(rows, lambda row: row[0]).items():
            suffix_cols = [
                i
                for i in (1, 2)
                if name is not None and len({row[i] for row in group_rows}) > 1
            ]
            for row in group_rows:
                if suffix_cols and row[suffix_cols[0]]:
                    row[0], row[suffix_cols[0]], changed = (
                        f"{name} - {row[suffix_cols[0]]}",
                        "",
                        True,
                    )
    return [
        (*line, name)
        for line, name in zip(
            data.price_list, make_names_unique([row[0] for row in rows])
        )
    ]
