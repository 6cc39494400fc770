"""In-memory access to a folder of Parquet tables, plus helpers shared by the reference implementations."""

import csv
import io
import re
from collections import defaultdict, namedtuple
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force.pages import amount, parse


def group(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def term(sku):
    return sku.replace("-", "").replace(" ", "")


def normalize_code(text):
    return re.sub("[^A-Za-z0-9]", "", text or "").upper()


def extract_word_set(text):
    return frozenset(re.findall(r"[^\W_]+", (text or "").lower()))


def above_zero(number):
    return number is not None and number > 0


def is_in_stock(status):
    return "In Stock" in (status or "") and "Not In Stock" not in status


def answered(fetch):
    return fetch.status == 200 and bool(fetch.html)


def parse_fetch(fetch):
    return parse(fetch.url, fetch.html)


def parse_csv_records(body, encoding):
    """Parse CSV bytes into (header, data records), converting empty fields to None."""
    reader = csv.reader(io.StringIO(body.decode(encoding), newline=""))
    records = [[field or None for field in record] for record in reader if record]
    return (
        (records[0], [record for record in records if record != records[0]])
        if records
        else ([], [])
    )


class FetchLog:
    def __init__(self, rows, has_login):
        self.fetches = sorted(
            set(rows), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
        )
        self.good = [
            f
            for f in self.fetches
            if answered(f) and not (has_login and parse_fetch(f).login_failed)
        ]
        self.by_url = group(self.fetches, lambda fetch: fetch.url)
        self.current = {fetch.url: fetch for fetch in self.good}
        self.pages = {url: parse_fetch(fetch) for url, fetch in self.current.items()}

    def missing(self, url):
        return (
            "not_fetched"
            if url not in self.by_url
            else "no_good_fetch" if url not in self.pages else None
        )


class ReferenceDataset:
    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        rows = sorted(
            (row_type(**row) for row in table.to_pylist()), key=lambda row: row[0]
        )
        setattr(self, name, rows)
        return rows

    @cached_property
    def shop(self):
        return FetchLog(self.shop_pages, has_login=True)

    @cached_property
    def rival(self):
        return FetchLog(self.rival_pages, has_login=False)

    @cached_property
    def sites(self):
        return {site.site: site for site in self.rival_sites}

    @cached_property
    def entries(self):
        return {
            line.oemsku: line for line in self.price_list if line.oemsku is not None
        }

    @cached_property
    def records(self):
        return {row.url: row for row in self.product_rows if row.url is not None}

    @cached_property
    def listings(self):
        return {
            row.url: row[1:4]
            for row in reversed(self.catalogue_rows)
            if row.url is not None
        }

    def search_url(self, site, sku):
        return self.sites[site].search_template.replace("{}", term(sku))

    def raw_search_url(self, sku):
        return self.sites["birch"].search_template.replace("{}", sku)

    def lookup_url(self, number):
        return self.sites["elm"].base_url + "products/" + number

    def rival_field(self, url, field):
        return self.rival.pages[url][field] if url in self.rival.pages else None

    def offer(self, site, sku):
        return amount(self.rival_field(self.search_url(site, sku), "tag_price"))

    def offers(self, sku):
        """Return offers with a positive price as (price, site) tuples, cheapest first."""
        return sorted(
            (self.offer(site, sku), site)
            for site in self.sites
            if above_zero(self.offer(site, sku))
        )

    def hits(self, sku):
        pages = self.rival.pages
        links = (
            pages[self.raw_search_url(sku)].result_links
            if self.raw_search_url(sku) in pages
            else []
        )
        return {url: pages[url] for _, url in links if url in pages}


load = cache(ReferenceDataset)
