"""The streaming jobs across restarts, replays and late files."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from pricelens.operators.errors import ERROR
from pricelens.plans.crawl.archive import archive_fetches
from pricelens.schemas import TABLE_SCHEMAS
from pricelens.sources.stores import AppendStore, SnapshotStore, UpsertStore
from pricelens.sources.tables import Tables
from pricelens.streaming import competitors, runner, seen_ids, shop
from tests.brute_force import competitors as brute_rivals
from tests.brute_force import promises
from tests.brute_force import shop as brute_shop
from tests.brute_force.tables import load
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.small_shop import (
    START_TIME,
    STORE_URL,
    Shop,
    item_page,
    item_url,
    search_page,
    search_url,
    write_rows,
)
from tests.stops import stopped_at, stopped_while_renaming


@pytest.fixture
def deliver(tmp_path, built_tables):
    """Add a file of rows to a watched folder, and return the inputs that name it."""

    def add_file(table, rows):
        folder = tmp_path / table
        write_rows(table, rows, folder / f"{len(list(folder.glob('*')))}.parquet")
        return {"folder": built_tables, table: folder}

    return add_file


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            shop.stream_listing_products,
            "shop_pages",
            brute_shop.stream_listing_products,
        ),
        (shop.stream_link_frontier, "shop_pages", brute_shop.stream_link_frontier),
        (
            competitors.stream_undercut_alerts,
            "rival_pages",
            brute_rivals.stream_undercut_alerts,
        ),
        (
            competitors.stream_latest_competitor_price,
            "rival_pages",
            brute_rivals.stream_latest_competitor_price,
        ),
    ],
)
def test_old_and_repeated_rows_may_arrive_after_a_restart(
    spark, built_tables, deliver, output, job, table, expected
):
    data = load(built_tables)
    newest_first = sorted(
        getattr(data, table), key=lambda fetch: fetch.fetched_at, reverse=True
    )
    half = len(newest_first) // 2
    job(spark, deliver(table, newest_first[:half] + newest_first[::3]), output)
    assert_same_rows(
        job(spark, deliver(table, newest_first[half:]), output), expected(data)
    )


def test_a_replayed_batch_is_not_counted_twice(spark, deliver, output):
    log = Shop()
    for minute, status in ((0, 200), (59, 429), (60, None), (1, 503)):
        log.rival_fetch(item_url("a"), "<p>", minute, status)
        inputs = deliver("rival_pages", log.rows["rival_pages"][-2:])
    with stopped_at(UpsertStore, "upsert", call=1, after=True):
        competitors.stream_fetch_health(spark, inputs, output, files_per_batch=2)
    hours = competitors.stream_fetch_health(spark, inputs, output, files_per_batch=2)
    assert to_sorted_tuples(hours) == [
        ("birch", START_TIME, 3, 1, 1, 1, 0),
        ("birch", START_TIME + timedelta(hours=1), 1, 0, 0, 0, 1),
    ]


def test_a_flood_of_copies_counts_once(spark, built_tables, deliver, output):
    data = load(built_tables)
    flood = [data.shop.current[STORE_URL + "list?cat=9"]] * 3000
    products = shop.stream_listing_products(
        spark, deliver("shop_pages", data.shop_pages + flood), output
    )
    assert_same_rows(products, brute_shop.stream_listing_products(data))


def test_a_late_fetch_joins_two_runs(spark, deliver, output):
    log = Shop()
    for minute in (10, 70, 101, 40):
        log.rival_fetch(item_url("a"), "<p>", minute)
    *early, late = log.rows["rival_pages"]
    assert (
        competitors.stream_crawl_runs(
            spark, deliver("rival_pages", early), output
        ).count()
        == 3
    )
    runs = competitors.stream_crawl_runs(spark, deliver("rival_pages", [late]), output)
    assert [(end - start, n) for _, start, end, n, _ in to_sorted_tuples(runs)] == [
        (timedelta(hours=1), 3),
        (timedelta(0), 1),
    ]


def test_either_half_of_a_match_waits_across_a_restart(spark, deliver, output):
    log = Shop()
    log.rival_fetch(item_url("pad"), item_page("Pad", "AB-100200", "", "$1"))
    log.rival_fetch(search_url("birch", "0012345"), search_page(items=["disc"]))
    log.rival_fetch(
        search_url("birch", "AB-100200"), search_page(items=["pad", "disc"])
    )
    log.rival_fetch(item_url("disc"), item_page("Disc", "", "0012345", "$1"))
    fetches = log.rows["rival_pages"]
    assert competitors.stream_sku_match(
        spark, deliver("rival_pages", fetches[:2]), output
    ).isEmpty()
    matches = competitors.stream_sku_match(
        spark, deliver("rival_pages", fetches[2:]), output
    )
    assert [row[:2] for row in to_sorted_tuples(matches)] == [
        ("0012345", item_url("disc")),
        ("AB-100200", item_url("pad")),
    ]


def test_neither_a_replay_nor_a_second_delivery_repeats_a_product(
    spark, built_tables, deliver, output
):
    data = load(built_tables)
    inputs = deliver("shop_pages", data.shop_pages)
    with stopped_at(AppendStore, "append_missing", call=1, after=True):
        shop.stream_product_resume(spark, inputs, output)
    appended = shop.stream_product_resume(
        spark, deliver("shop_pages", data.shop_pages), output
    ).collect()
    promises.stream_product_resume(data, appended)
    stored = AppendStore(
        spark, f"{output}/products", TABLE_SCHEMAS["product_rows"]
    ).read()
    assert (
        stored.count()
        == stored.select("line_no").distinct().count()
        == len(data.product_rows) + len(appended)
    )
    failed = {
        fetch.url
        for fetch in set(data.shop.fetches) - set(data.shop.good)
        if fetch.status == 200 and fetch.html
    }
    errors = AppendStore(spark, f"{output}/failed_logins", ERROR).read()
    assert_same_rows(errors, [("detail", url, "login_failed") for url in failed])


@pytest.mark.parametrize(
    "order",
    [("shop_pages", "catalogue_rows"), ("catalogue_rows", "shop_pages")],
    ids="-".join,
)
def test_pages_and_catalogue_rows_wait_for_each_other(
    spark, built_tables, deliver, tmp_path, order
):
    output = str(tmp_path / "output")
    data = load(built_tables)
    inputs = deliver("shop_pages", []) | deliver("catalogue_rows", [])
    # The worse rows come first, so that the better ones must revise the records.
    rows = {
        "shop_pages": data.shop.fetches,
        "catalogue_rows": data.catalogue_rows[::-1],
    }
    (first, second), options = order, {"files_per_batch": 2, "state_partitions": 2}
    deliver(first, rows[first])
    assert shop.stream_catalogue_details(spark, inputs, output, **options).isEmpty()
    deliver(second, rows[second][: -len(rows[second]) // 3])
    with stopped_at(UpsertStore, "upsert", call=1, after=True):
        shop.stream_catalogue_details(spark, inputs, output, **options)
    deliver(second, rows[second])
    added = shop.stream_catalogue_details(spark, inputs, output, **options).collect()
    assert_same_rows(added, brute_shop.stream_catalogue_details(data))

    store = UpsertStore(
        spark,
        f"{output}/streamed_products",
        shop.STREAMED_PRODUCT_SCHEMA,
        ["url", "line_no"],
    )
    assert_same_rows(
        store.read().where("fetch_id is null").drop("fetch_id"), data.product_rows
    )
    state = spark.read.load(
        f"{output}/streams/catalogue_details/checkpoint", "statestore"
    )
    assert (
        state.count()
        <= len({*data.shop.by_url, *data.listings})
        < len(data.shop.fetches)
    )
    failed = {
        fetch.url
        for fetch in set(data.shop.fetches) - set(data.shop.good)
        if fetch.status == 200 and fetch.html
    }
    assert sorted(
        row.key for row in spark.read.parquet(f"{output}/failed_logins").collect()
    ) == sorted(failed)


@pytest.mark.parametrize("share", [0, 0.001, 0.03, 0.5, 0.999, 1])
def test_seen_ids_are_packed_exactly_and_never_take_more_than_a_bitmap(share):
    seen = np.random.default_rng(1).random(seen_ids.BLOCK_IDS) < share
    state = seen_ids.encode_seen_flags(seen)
    assert (seen_ids.decode_seen_flags(state) == seen).all()
    assert len(state) <= min(4 * (~seen).sum() + 2, seen_ids.BLOCK_IDS // 8)


def test_the_state_of_seen_fetches_grows_with_the_gaps_and_late_rows_close_them(
    spark, deliver, tmp_path
):
    output = str(tmp_path / "output")

    def take_up(ids):
        inputs = deliver(
            "rival_pages",
            [(number, "fir", "u", START_TIME, 200, None, "<p>") for number in ids],
        )
        (hour,) = competitors.stream_fetch_health(
            spark, inputs, output, state_partitions=2
        ).collect()
        state = spark.read.load(
            f"{output}/streams/fetch_health/checkpoint", "statestore", operatorId=1
        )
        return hour.n_fetches, sorted(
            len(row.value.groupState.seen) for row in state.collect()
        )

    ids = set(range(-seen_ids.BLOCK_IDS, seen_ids.BLOCK_IDS))
    late = {5, 6, 7, 100, 60_000}
    assert take_up(ids - late) == (len(ids) - len(late), [2, 2 + 3 * 4])
    assert take_up([*late, *late, *range(-50, 50)]) == (len(ids), [2, 2])


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            shop.stream_listing_products,
            "shop_pages",
            brute_shop.stream_listing_products,
        ),
        (
            competitors.stream_undercut_alerts,
            "rival_pages",
            brute_rivals.stream_undercut_alerts,
        ),
    ],
)
def test_appending_streams_keep_ranges_of_ids_and_no_key_per_row(
    spark, built_tables, deliver, tmp_path, job, table, expected
):
    output = str(tmp_path / "output")
    data = load(built_tables)
    ((fetch_id, n_rows),) = Counter(row[0] for row in expected(data)).most_common(1)
    _, *page = (
        Tables(spark, built_tables).read(table).where(f"fetch_id = {fetch_id}").first()
    )

    def take_up(ids):
        appended = job(
            spark,
            deliver(table, [(number, *page) for number in ids]),
            output,
            state_partitions=2,
        )
        state = spark.read.load(
            f"{output}/streams/{job.__name__.removeprefix('stream_')}/checkpoint",
            "statestore",
        )
        sizes = [len(row.value.groupState.seen) for row in state.collect()]
        return Counter(row.fetch_id for row in appended.collect()), sizes

    ids, late = set(range(500)), {7, 8, 300}
    assert take_up(ids - late) == (dict.fromkeys(ids - late, n_rows), [3 * 4])
    assert take_up([*late, *late, *range(50)]) == (dict.fromkeys(ids, n_rows), [4])


def test_the_archive_can_be_watched(spark, built_tables, output):
    archive_fetches(
        Tables(spark, built_tables).read("rival_pages"), f"{output}/archive"
    )
    prices = competitors.stream_latest_competitor_price(
        spark, {"rival_pages": f"{output}/archive"}, output
    )
    assert_same_rows(
        prices, brute_rivals.stream_latest_competitor_price(load(built_tables))
    )


def test_a_table_that_is_replaced_by_a_longer_one_is_taken_up_where_it_ended(
    spark, built_tables, tmp_path, output
):
    store = SnapshotStore(
        spark, str(tmp_path / "products"), TABLE_SCHEMAS["product_rows"]
    )
    for n_rows in (3, 5):
        store.publish(
            Tables(spark, built_tables)
            .read("product_rows")
            .orderBy("line_no")
            .limit(n_rows)
        )
        counts = shop.stream_insights_report(
            spark, {"product_rows": store.path}, output, files_per_batch=10
        )
        assert counts.where("category_name is null").first().n_rows == n_rows


def test_the_report_follows_a_growing_store(spark, tmp_path, output):
    store = AppendStore(
        spark, str(tmp_path / "products"), TABLE_SCHEMAS["product_rows"]
    )
    row = ("Brakes", "Pads", "Pad", "1", None, None, None, "In Stock", "u")
    inputs = {"product_rows": store.path}
    store.append(spark.createDataFrame([(1, *row)], store.schema).coalesce(1))
    with stopped_at(SnapshotStore, "publish", call=1, after=True):
        shop.stream_insights_report(spark, inputs, output)
    with stopped_while_renaming(lambda file: file.suffix == ".parquet"):
        store.append(spark.createDataFrame([(2, *row)], store.schema).coalesce(1))
    store.append(spark.createDataFrame([(2, *row)], store.schema).coalesce(1))
    assert to_sorted_tuples(shop.stream_insights_report(spark, inputs, output)) == [
        ("Brakes", "Pads", 2, 2),
        (None, None, 2, 2),
    ]
    (report,) = Path(output, "reports", "products").glob("*.txt")
    assert report.read_text() == "Total Rows: 2\nBrakes\tPads\t2\n"


def test_the_state_gets_the_partitions_that_are_asked_for(spark, built_tables, output):
    competitors.stream_latest_competitor_price(
        spark, built_tables, output, state_partitions=3
    )
    state = Path(output, "streams", "latest_prices", "checkpoint", "state", "0")
    assert sorted(folder.name for folder in state.glob("[0-9]*")) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("master", "cores", "setting", "expected"),
    [
        ("yarn", 2, None, 200),
        ("yarn", 4000, None, 4000),
        ("yarn", 2, "64", 64),
        ("local[2]", 2, None, 2),
    ],
)
def test_state_partitions_do_not_follow_a_cluster_that_starts_small(
    spark, master, cores, setting, expected
):
    conf = spark.newSession().conf
    conf.unset("spark.sql.shuffle.partitions")
    if setting:
        conf.set("spark.sql.shuffle.partitions", setting)
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(master=master, defaultParallelism=cores)
    )
    assert runner.default_state_partitions(session) == expected


def test_a_preview_reads_only_some_of_many_files(spark, built_tables, deliver, output):
    n_files = 8 * spark.sparkContext.defaultParallelism
    *_, inputs = [
        deliver("rival_pages", load(built_tables).rival_pages[:1])
        for _ in range(n_files)
    ]
    assert (
        runner.StreamJob(spark, inputs, output, "preview", None)
        .preview("rival_pages")
        .count()
        == n_files // 2
    )
