"""Tests for batched scrapes and for recurring scrapes of a growing shop."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, length

from pricelens.plans.catalogue import batches, discovery, runs
from pricelens.schemas import PRODUCT_SCHEMA
from pricelens.sources import fetch_log
from pricelens.sources.page_index import PageIndex
from pricelens.sources.scratch import materialize
from pricelens.sources.stores import AppendStore
from pricelens.sources.tables import Tables
from tests.brute_force import shop as expected
from tests.brute_force.tables import load
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.small_shop import (
    STORE_URL,
    Shop,
    anchor,
    home_page,
    listing_page,
    product_page,
    product_url,
    write_rows,
)
from tests.stops import stopped_at

N_PRODUCTS, PAGE_BYTES = 120, 100_000


@pytest.fixture(scope="module")
def heavy_shop(tmp_path_factory):
    """Write a shop dataset whose size is dominated by page HTML, with fetches logged in random order."""
    shop, rng = Shop(), random.Random(1)
    for number in range(N_PRODUCTS):
        shop.add("catalogue_rows", "Brakes", "Pads", "Pad", product_url(str(number)))
    for number in rng.sample(range(N_PRODUCTS), N_PRODUCTS):
        shop.shop_fetch(
            product_url(str(number)),
            product_page(ours="$1") + rng.randbytes(PAGE_BYTES // 2).hex(),
        )
    return shop.write(tmp_path_factory.mktemp("heavy"))


@pytest.fixture
def logs_read(spark):
    """Return a function that measures the file bytes `action(session)` reads, relative to heavy_shop's HTML size."""
    session = spark.newSession()
    # Hadoop does not count vectored reads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics

    def measure(action):
        bytes_before = sum(entry.getBytesRead() for entry in get_statistics())
        action(session)
        return (
            sum(entry.getBytesRead() for entry in get_statistics()) - bytes_before
        ) / (N_PRODUCTS * PAGE_BYTES)

    return measure


def test_40_batches_read_about_as_much_html_as_4(heavy_shop, logs_read):
    def read_batches(session, batch_size):
        tables = Tables(session, heavy_shop)
        plan = batches.plan_batches(
            tables.read("catalogue_rows"), tables.read("product_rows"), batch_size
        )
        index = PageIndex(tables.shop_log(), plan)
        for batch in range(N_PRODUCTS // batch_size):
            pages = (
                index.log_of(batch + 1)
                .rows.where(length("html") > PAGE_BYTES)
                .select("url")
                .collect()
            )
            numbers = range(batch * batch_size, (batch + 1) * batch_size)
            assert {row.url for row in pages} == {
                product_url(str(number)) for number in numbers
            }

    read_ratio_4 = logs_read(lambda s: read_batches(s, 30))
    read_ratio_40 = logs_read(lambda s: read_batches(s, 3))
    assert 1 < read_ratio_4 < 2.3 and read_ratio_40 < 1.15 * read_ratio_4


def test_batched_scrape_reads_each_page_at_most_twice(heavy_shop, logs_read):
    assert (
        1
        < logs_read(
            lambda session: batches.detail_scrape_saved_batches(session, heavy_shop)
        )
        < 2.4
    )


@pytest.mark.parametrize("max_broadcast", [fetch_log.MAX_BROADCAST_URLS, 0])
def test_batch_reads_only_files_containing_its_pages(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(fetch_log, "MAX_BROADCAST_URLS", max_broadcast)
    shop = Shop()
    for name, urls in {
        "first": "a",
        "mixed": "abcx",
        "last": "bc",
        "other": "xy",
    }.items():
        for url in urls:
            shop.shop_fetch(url, name)
        write_rows(
            "shop_pages",
            shop.rows["shop_pages"][-len(urls) :],
            tmp_path / f"{name}.parquet",
        )
    plan = spark.sql("VALUES ('a', 1), ('b', 2), ('c', 3)").toDF("url", "batch_no")
    index = PageIndex(Tables(spark, {"shop_pages": tmp_path}).shop_log(), plan)
    for name in ("mixed", "last", "other"):
        # Corrupt the file so that any attempt to read it fails.
        (tmp_path / f"{name}.parquet").write_bytes(b"unreadable")
    assert to_sorted_tuples(index.log_of(1).rows.select("fetch_id", "url")) == [
        (1, "a"),
        (4, "a"),
    ]


def test_new_urls_get_new_plan_after_previous_plan_completes(
    spark, built_tables, output
):
    tables = Tables(spark, built_tables)
    data = load(built_tables)
    log = tables.read("shop_pages")
    inputs = {"folder": built_tables, "shop_pages": log.union(log)}
    new_url = expected.product_detail_scrape(data)[0][-1]
    initial_catalogue = tables.read("catalogue_rows").where(col("url") != new_url)
    batches.detail_scrape_saved_batches(
        spark, inputs | {"catalogue_rows": initial_catalogue}, output, batch_size=99
    )
    for _ in range(2):
        reports = batches.detail_scrape_saved_batches(
            spark, inputs, output, batch_size=99
        )
    all_products = [
        row[1:] for row in data.product_rows
    ] + expected.product_detail_scrape(data)
    assert_same_rows(
        AppendStore(spark, f"{output}/batched_products", PRODUCT_SCHEMA).read(),
        all_products,
    )
    assert to_sorted_tuples(reports.where("category_name is null"))[2:] == [
        (2, None, None, len(all_products), 1)
    ]


def test_interrupted_run_resumes_and_next_run_appends_nothing(spark, tmp_path, output):
    shop = Shop()
    shop.shop_fetch(STORE_URL, home_page(anchor("Other", "list?cat=1")))
    for minute, numbers in ((0, "abc"), (60, "abcde")):
        shop.shop_fetch(
            STORE_URL + "list?cat=1",
            listing_page(*(anchor(n, product_url(n)) for n in numbers)),
            minute,
        )
    for minute, number in ((1, "a"), (2, "d"), (60, "b"), (61, "a"), (62, "e")):
        shop.shop_fetch(product_url(number), product_page(ours=f"${minute}"), minute)
    folder = shop.write(tmp_path)
    options = {"cutoffs": "2025-03-03T01:00", "batch_size": 2}

    with stopped_at(runs, "write_count_report", call=4, after=True):
        runs.recurring_shop_scrape(spark, folder, output, **options)
    (report,) = Path(output, "reports", "products").glob("*.txt")
    assert report.read_text().startswith("Total Rows: 3\n")
    appended = runs.recurring_shop_scrape(spark, folder, output, **options)
    appended = appended.select("run_no", "product_number", "our_price")
    assert to_sorted_tuples(appended) == [
        (1, "a", "$1"),
        (2, "b", "$60"),
        (2, "d", "$2"),
        (2, "e", "$62"),
    ]
    errors = spark.read.parquet(f"{output}/errors").select("run_no", "key", "reason")
    assert to_sorted_tuples(errors) == [
        (run, product_url(n), "not_fetched")
        for run, n in ((1, "b"), (1, "c"), (2, "c"))
    ]
    assert runs.shop_scrape_run(spark, folder, output).isEmpty()


def test_discovery_handles_arbitrarily_large_page_counts(spark, tmp_path, output):
    shop = Shop()
    large_url = STORE_URL + "list?cat=1"
    overflow_url = STORE_URL + "list?cat=2"
    shop.shop_fetch(
        STORE_URL, home_page(anchor("Other", large_url), anchor("Other", overflow_url))
    )
    shop.shop_fetch(large_url, listing_page(last=10**12))
    shop.shop_fetch(overflow_url, listing_page(last=10**30))
    for page_no in (0, 1, 2, "03", 5, 10**12, 10**12 + 1):
        shop.shop_fetch(
            f"{large_url}&page={page_no}", listing_page(anchor(str(page_no), "product"))
        )
    shop.shop_fetch(f"{large_url}&page=4", "", status=503)
    folder = shop.write(tmp_path)

    catalogue = discovery.catalogue_discovery(spark, folder, output)
    assert sorted(int(row.product_name) for row in catalogue.collect()) == [
        1,
        2,
        5,
        10**12,
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/errors").drop("stage")) == [
        (f"{large_url}&page=3", "not_fetched"),
        (f"{large_url}&page=4", "no_good_fetch"),
        (f"{large_url}&page=6..{10**12 - 1}", "not_fetched"),
        (f"{overflow_url}&page=1..{2**63 - 1}", "not_fetched"),
    ]
    gaps = discovery.listing_page_gaps(spark, folder).select("first_page", "last_page")
    assert sorted(gaps.collect()) == [(1, 2**63 - 1), (3, 4), (6, 10**12 - 1)]


def test_large_listing_uses_adaptive_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    url = expr("concat('list', if(id % 2 = 0, 0, id), '&page=', id)").alias("url")
    pages = materialize(session.range(1, 20_001, numPartitions=8).select(url))
    listings = session.range(20_000).selectExpr(
        "concat('list', id) as listing_url", "100 as page_count"
    )
    matched_pages = discovery.match_listing_pages(pages, materialize(listings))
    assert sorted(row.page_no for row in matched_pages.collect()) == list(range(1, 101))
    matched_pages.explain()
    assert "skew=true" in capsys.readouterr().out
