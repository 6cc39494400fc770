"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

import csv
import gzip
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from pricelens.functions.places import Selector, Step
from pricelens.plans import full_run
from pricelens.plans.catalogue import (
    batches,
    details,
    discovery,
    exports,
    history,
    insights,
    store,
)
from pricelens.plans.competitors import extraction, lookup, market, offers
from pricelens.plans.crawl import archive, failures
from pricelens.plans.matching import hits
from pricelens.plans.price_list import discontinued, names, publication, updates
from pricelens.profiles import RIVAL_PROFILE, InvalidProfileError
from pricelens.schemas import (
    PRICE_LINE_SCHEMA,
    PRODUCT_SCHEMA,
    TABLE_SCHEMAS,
    MissingColumnsError,
)
from pricelens.sources import fetch_log
from pricelens.sources.deliveries import LOADED_FILES_SCHEMA, QUARANTINE_SCHEMA
from pricelens.sources.files import FileSystemPath
from pricelens.sources.stores import AppendStore, SnapshotStore
from pricelens.sources.tables import Tables
from tests.brute_force import competitors, shop
from tests.brute_force.tables import load
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.small_shop import (
    STORE_URL,
    Shop,
    item_page,
    item_url,
    product_page,
    product_url,
    search_page,
    search_url,
)
from tests.stops import stopped_at


@pytest.fixture
def data(built_tables):
    return load(built_tables)


@pytest.fixture
def written(spark, output):
    """Return a function that reads a Parquet table from the output folder as sorted tuples."""
    return lambda name: to_sorted_tuples(spark.read.parquet(f"{output}/{name}"))


def read_csv_rows(folder):
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_report_lines(folder):
    (file,) = Path(folder).glob("*.txt")
    return file.read_text(encoding="utf-8").splitlines()


def test_discovery_overwrites_catalogue_and_records_errors(
    spark, built_tables, output, written
):
    spark.range(5).write.csv(f"{output}/catalogue.csv", header=True)
    catalogue_df = discovery.catalogue_discovery(spark, built_tables, output)
    assert_same_rows(
        [tuple(row.values()) for row in read_csv_rows(f"{output}/catalogue.csv")],
        catalogue_df,
    )
    assert set(written("errors")) >= {
        ("login", STORE_URL, "login_failed"),
        ("home", STORE_URL, "anchor_without_href"),
        ("home", "https://two.shop.example/store/", "no_good_fetch"),
        ("category", STORE_URL + "browse?cat=2", "no_good_fetch"),
        ("listing", STORE_URL + "list?cat=4", "not_fetched"),
        ("listing_page", STORE_URL + "list?cat=1&page=1", "anchor_without_href"),
        ("listing_page", STORE_URL + "list?cat=1&page=3", "not_fetched"),
    }


def test_resumed_detail_scrape_appends_only_missing_rows(
    spark, built_tables, data, output, written
):
    with stopped_at(AppendStore, "append", call=3):
        details.product_detail_scrape(spark, built_tables, output, batches=3)
    product_store = AppendStore(spark, f"{output}/products", PRODUCT_SCHEMA)
    expected = [row[1:] for row in data.product_rows] + shop.product_detail_scrape(data)
    n_stored = product_store.read().count()
    assert len(data.product_rows) < n_stored < len(expected)
    assert (
        details.product_detail_scrape(spark, built_tables, output).count()
        == len(expected) - n_stored
    )
    assert details.product_detail_scrape(spark, built_tables, output).isEmpty()
    assert_same_rows(product_store.read(), expected)
    assert (
        read_report_lines(f"{output}/reports/products")[0]
        == f"Total Rows: {len(expected)}"
    )
    assert {reason for *_, reason in written("errors")} == {
        "null_url",
        "login_failed",
        "not_fetched",
        "no_good_fetch",
    }


def test_detail_scrape_returns_same_records_above_broadcast_limit(
    spark, built_tables, data, monkeypatch
):
    monkeypatch.setattr(fetch_log, "MAX_BROADCAST_URLS", 0)
    assert_same_rows(
        details.product_detail_scrape(spark, built_tables),
        shop.product_detail_scrape(data),
    )


def test_large_listing_expands_to_all_pages(spark):
    listings_df = spark.createDataFrame(
        [("u", 25_001), ("none", 0)], "listing_url string, page_count bigint"
    )
    urls = {
        row.page_url for row in discovery.expand_listing_pages(listings_df).collect()
    }
    assert urls == {f"u&page={number}" for number in range(1, 25_002)}


def test_all_urls_are_pending_without_product_store(spark, built_tables, data):
    inputs = {"catalogue_rows": f"{built_tables}/catalogue_rows.parquet"}
    assert_same_rows(details.pending_product_urls(spark, inputs), data.catalogue_rows)
    assert {
        row.url for row in details.approx_pending_urls(spark, inputs).collect()
    } == set(data.listings)


def test_count_reports_start_with_the_total(spark, built_tables, output):
    insights.catalogue_insights_report(
        spark, {"catalogue_rows": f"{built_tables}/catalogue_rows.parquet"}, output
    )
    groups = [
        "Brakes\tDiscs\t2",
        "Brakes\tPads\t1",
        "Fuel\t\t1",
        "Fuel\tPumps\t2",
        "Other\tOther\t1",
    ]
    assert read_report_lines(f"{output}/reports/catalogue") == [
        "Total Rows: 9",
        *groups,
    ]
    assert read_report_lines(f"{output}/reports/products") == ["Total Rows: 0"]


def test_lookup_does_not_append_duplicate_product_numbers(
    spark, built_tables, data, output, written
):
    inputs = {"folder": built_tables, "lookup_rows": f"{output}/missing"}
    assert (
        lookup.competitor_number_lookup(spark, inputs, output, sample_size=2).count()
        == 2
    )
    lookup.competitor_number_lookup(spark, inputs, output)
    stored = (
        AppendStore(spark, f"{output}/lookups", TABLE_SCHEMAS["lookup_rows"])
        .read()
        .collect()
    )
    assert sorted(row.product_number for row in stored) == [
        "0012345",
        "AB-100200",
        "CLIP-0001",
        "GONE-22",
        "NEW-333",
    ]
    assert written("errors") == [("lookup", "12345.0", "not_fetched")]


def test_resumed_sku_match_writes_each_pair_to_exactly_one_store(
    spark, built_tables, data, output, written
):
    with stopped_at(AppendStore, "append", call=2):
        hits.competitor_sku_match(spark, built_tables, output)
    hits.competitor_sku_match(spark, built_tables, output)
    pairs = list(competitors.competitor_sku_match(data))
    matched = [
        (name, sku, price, url)
        for sku, url, is_match, _, _, name, price in pairs
        if is_match
    ]
    unmatched = [
        (sku, part_no, sku_id, url)
        for sku, url, is_match, part_no, sku_id, *_ in pairs
        if not is_match
    ]
    assert_same_rows(
        AppendStore(spark, f"{output}/matched", hits.MATCHED_SCHEMA).read(), matched
    )
    assert_same_rows(
        AppendStore(spark, f"{output}/unmatched", hits.UNMATCHED_SCHEMA).read(),
        unmatched,
    )
    missing = {
        ("item", item_url("unfetched"), "not_fetched"),
        ("search", search_url("birch", "-"), "not_fetched"),
    }
    assert set(written("errors")) >= missing


def test_price_comparison_writes_one_column_per_site(
    spark, built_tables, output, written
):
    comparison_df = offers.brand_sample_price_comparison(
        spark, built_tables, output, rows_per_brand=1, seed=7
    )
    rows = read_csv_rows(f"{output}/price_comparison.csv")
    assert sorted(row["brand"] for row in rows) == ["Acme", "Böck", "acme "]
    assert list(rows[0]) == comparison_df.columns
    assert len(written("errors")) == sum(
        price is None for row in comparison_df.collect() for price in row[6:]
    )


def test_names_csv_preserves_quotes_line_breaks_and_leading_zeros(
    spark, built_tables, output, written
):
    names.unique_product_names(spark, built_tables, output)
    name_by_sku = {
        row["oemsku"]: row["modified_name"]
        for row in read_csv_rows(f"{output}/named_price_list.csv")
    }
    assert (
        name_by_sku["K 77/9+x"] == 'Knob 3", two\r\nlines ' and "0012345" in name_by_sku
    )
    reason_counts = Counter(reason for *_, reason in written("errors"))
    assert reason_counts == {"no_description": 2, "shared_description_without_sku": 1}


def test_price_list_is_split_into_current_and_discontinued(spark, tmp_path, output):
    builder = Shop()
    histories = {
        "007": ["+--", "-+-"],
        "7": ["+-", "+"],
        "back": ["-+?"],
        "never": ["--?"],
        "quiet": ["?"],
        None: [],
    }
    for sku, storefront_histories in histories.items():
        builder.price_line("Acme", sku, 'Pad, "two"\nlines', "1", "2")
        for storefront, outcomes in zip(("one.", "two."), storefront_histories):
            for minute, outcome in enumerate(outcomes):
                url = product_url(sku).replace("one.", storefront)
                status = {"+": 200, "-": 404, "?": 503}[outcome]
                builder.shop_fetch(
                    f"{url}&n={minute}", product_page(ours="$1"), minute, status
                )
    folder = builder.write(tmp_path)
    flagged_df = discontinued.price_list_without_discontinued(spark, folder, output)
    assert_same_rows(flagged_df, shop.price_list_without_discontinued(load(folder)))
    assert sorted(
        row["oemsku"] for row in read_csv_rows(f"{output}/discontinued_lines.csv")
    ) == ["007", "never"]
    current_df = Tables(spark, {"price_list": f"{output}/current_price_list.csv"}).read(
        "price_list"
    )
    assert_same_rows(
        current_df,
        [
            line
            for line in load(folder).price_list
            if line.oemsku not in ("007", "never")
        ],
    )


def test_proposals_are_written_as_csv(spark, built_tables, output):
    proposals = market.repricing_to_99(spark, built_tables, output).collect()
    prices = {
        row["oemsku"]: row["new_price"]
        for row in read_csv_rows(f"{output}/price_proposals.csv")
    }
    assert prices == {row.oemsku: str(row.new_price) for row in proposals}


def test_rerunning_one_site_replaces_only_its_offers(spark, built_tables, data, output):
    offers.competitor_offers(spark, built_tables, output)
    no_fetch_inputs = {
        "folder": built_tables,
        "rival_pages": Tables(spark, built_tables).read("rival_pages").limit(0),
    }
    expected = [
        (*row[:3], None, None, "not_fetched") if row[1] == "fir" else row
        for row in competitors.competitor_offers(data)
    ]
    assert_same_rows(
        offers.competitor_offers(spark, no_fetch_inputs, output, site="fir"), expected
    )


def test_extraction_validates_and_applies_custom_site_profile(
    spark, built_tables, data, tmp_path, output
):
    profile_path = tmp_path / "profile.json"
    inputs = {"folder": built_tables, "rival_profile": profile_path}
    profile_path.write_text(
        '{"cart": {"path": [{"tag": "span", "class_word": "cart price"}]}}'
    )
    with pytest.raises(InvalidProfileError):
        extraction.site_profile_extraction(spark, inputs, output)
    assert not Path(output).exists()
    profile_path.write_text(
        '{"cart": {"path": [{"tag": "span", "class_word": "cart-price"}]}}'
    )
    extracted_df = extraction.site_profile_extraction(spark, inputs, output)
    assert_same_rows(
        extracted_df.drop("site", "fetch_id"),
        [(url, "cart", "$0.00") for url in data.rival.pages],
    )
    assert Path(output, "page_fields", "site=elm").is_dir()


def test_interrupted_pipeline_resumes_from_unfinished_stage(
    spark, built_tables, data, output
):
    with pytest.raises(full_run.UnfinishedStageError):
        full_run.catalogue_to_competitor_run(
            spark, built_tables, output, stage="lookup"
        )
    with stopped_at(SnapshotStore, "publish", call=2):
        full_run.catalogue_to_competitor_run(spark, built_tables, output)
    spark.range(1).write.mode("append").parquet(f"{output}/details/rows")
    discovery_files = set(Path(output, "discovery").rglob("*"))
    products_df = full_run.catalogue_to_competitor_run(spark, built_tables, output)
    assert_same_rows(products_df, shop.catalogue_to_competitor_run(data))
    assert set(Path(output, "discovery").rglob("*")) == discovery_files
    record = (
        full_run.PipelineRun(Tables(spark, built_tables), output)
        .record("lookup")
        .read()
        .first()
    )
    assert record[:4] == ("lookup", 4, 2, 1)


def test_pipeline_validates_input_schema_before_writing(spark, built_tables, output):
    inputs = {
        "folder": built_tables,
        "shop_pages": f"{built_tables}/catalogue_rows.parquet",
    }
    with pytest.raises(MissingColumnsError, match="html"):
        full_run.catalogue_to_competitor_run(spark, inputs, output)
    assert not Path(output).exists()


def test_files_are_loaded_exactly_once_after_interruption(
    spark, built_tables, data, output
):
    with stopped_at(AppendStore, "append", call=2):
        exports.catalogue_file_load(spark, built_tables, output)
    for _ in range(2):
        assert_same_rows(
            exports.catalogue_file_load(spark, built_tables, output),
            shop.catalogue_file_load(data),
        )
    quarantine_df = AppendStore(
        spark, f"{output}/catalogue_files/quarantine", QUARANTINE_SCHEMA
    ).read()
    invalid_records = [
        ("x,y,z,", "no_url"),
        ("x,y,u3", "wrong_field_count"),
        ("1,2,3,4,5", "wrong_field_count"),
    ]
    assert_same_rows(quarantine_df.select("record", "reason"), invalid_records * 2)


def test_price_files_are_loaded_incrementally_from_folder(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Synthetic test data containing an invalid UTF-8 byte.
    (inbox / "march.csv").write_bytes(b"OEMSKU,BRAND\n007,A\n008,A\xff\n")
    updates.price_file_load(spark, {}, output, files=str(inbox))
    (inbox / "april.csv").write_bytes(b"BRAND,DESCRIPTION,COST,PRICE\nA,x,1,2\n")
    prices_df = updates.price_file_load(spark, {}, output, files=str(inbox))
    assert to_sorted_tuples(prices_df.select("oemsku", "brand")) == [("007", "A")]
    quarantine_df = (
        AppendStore(spark, f"{output}/price_files/quarantine", QUARANTINE_SCHEMA)
        .read()
        .drop("file_id")
    )
    assert to_sorted_tuples(quarantine_df)[-1] == (
        "march.csv",
        3,
        "008,A\xff",
        "invalid_utf8",
    )
    loaded_df = (
        AppendStore(spark, f"{output}/price_files/loaded_files", LOADED_FILES_SCHEMA)
        .read()
        .drop("file_id")
    )
    assert to_sorted_tuples(loaded_df) == [
        ("april.csv", "lacks OEMSKU", 0, 1),
        ("march.csv", "lacks DESCRIPTION, COST, PRICE", 1, 1),
    ]


def write_input_file(path, content, mtime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (mtime, mtime))
    return str(path.parent)


def test_loads_replaced_file_and_skips_already_loaded_file(spark, tmp_path, output):
    compressed = gzip.compress(b"OEMSKU,DESCRIPTION\nB,x")
    write_input_file(tmp_path / "inbox" / "long list.csv.gz", compressed, 1)
    inbox = write_input_file(tmp_path / "inbox" / "prices.csv", "OEMSKU,PRICE\nA,10", 1)
    updates.price_file_load(spark, {}, output, files=inbox)
    write_input_file(tmp_path / "inbox" / "prices.csv", "OEMSKU,PRICE\nA,99", 2)
    # Deliberately corrupt the loaded file so that any attempt to reread it fails.
    write_input_file(tmp_path / "inbox" / "long list.csv.gz", compressed[::-1], 1)
    prices_df = updates.price_file_load(spark, {}, output, files=inbox)
    assert_same_rows(
        prices_df.select("oemsku", "list_price"),
        [("A", Decimal(10)), ("A", Decimal(99)), ("B", None)],
    )


def test_empty_files_are_recorded_and_not_reingested(spark, built_tables, output):
    for _ in range(2):
        updates.price_file_load(spark, built_tables, output)
    loaded_df = AppendStore(
        spark, f"{output}/price_files/loaded_files", LOADED_FILES_SCHEMA
    ).read()
    assert loaded_df.where("header_problem = 'empty_file'").count() == 1
    assert len(list(Path(output, "price_files", "landing").iterdir())) == 1


@pytest.mark.parametrize("runs", [["a", "b"], ["b", "a"], ["ab"]], ids="-".join)
def test_upsert_is_independent_of_file_arrival_order(spark, tmp_path, output, runs):
    files = {
        "a": ("BRAND,OEMSKU,DESCRIPTION,COST,PRICE\nX,1,older,5,15", 1),
        "b": ("BRAND,OEMSKU,PRICE\nX,1,20", 2),
    }
    builder = Shop()
    builder.price_line("X", "1", "listed", "1", "10")
    folder = builder.write(tmp_path)
    for run in runs:
        inbox, *_ = [
            write_input_file(tmp_path / "inbox" / f"{name}.csv", *files[name])
            for name in run
        ]
        merged_df = updates.price_list_upsert(spark, folder, output, files=inbox)
    assert to_sorted_tuples(merged_df.select(PRICE_LINE_SCHEMA.names)) == [
        ("X", "1", "listed", 1, 20)
    ]


def test_publication_picks_up_new_files_and_resumes_after_interruption(
    spark, built_tables, data, output
):
    first_file_df = Tables(spark, built_tables).read("price_files").where("file_id = 1")
    publication.price_list_publication_run(
        spark, {"folder": built_tables, "price_files": first_file_df}, output
    )
    with stopped_at(SnapshotStore, "publish", call=1, after=True):
        publication.price_list_publication_run(spark, built_tables, output)
    merged_files = set(Path(output, "merged").rglob("*"))
    final_df = publication.price_list_publication_run(spark, built_tables, output)
    assert_same_rows(final_df, shop.price_list_publication_run(data))
    assert set(Path(output, "merged").rglob("*")) == merged_files
    assert len(read_csv_rows(f"{output}/final_price_list.csv")) == final_df.count()


def test_publication_detects_value_moved_to_null_column_and_profile_change(
    spark, tmp_path, output
):
    def run_publication(cost, price, profile=RIVAL_PROFILE):
        builder = Shop()
        builder.price_line("X", "1", "Pad", cost, price)
        builder.rival_fetch(search_url("fir", "1"), search_page("$30") + "<em>$20</em>")
        inputs = {
            "folder": builder.write(tmp_path / f"cost {cost}"),
            "rival_profile": profile,
        }
        return publication.price_list_publication_run(spark, inputs, output).first()[
            3:6
        ]

    assert run_publication("50", None) == (50, None, 30)
    assert run_publication(
        None, "50", RIVAL_PROFILE | {"tag_price": Selector((Step("em"),))}
    ) == (None, 50, 20)


def test_resumed_scrape_does_not_reprocess_saved_batches(
    spark, built_tables, data, output, monkeypatch
):
    expected = list(shop.detail_scrape_saved_batches(data))
    with stopped_at(batches, "write_count_report", call=3):
        batches.detail_scrape_saved_batches(spark, built_tables, output)
    totals = [row[3] for row in expected if row[1] is None]
    assert (
        read_report_lines(f"{output}/reports/products")[0] == f"Total Rows: {totals[1]}"
    )
    scrape_spy = Mock(wraps=batches.scrape_details)
    monkeypatch.setattr(batches, "scrape_details", scrape_spy)
    assert_same_rows(
        batches.detail_scrape_saved_batches(
            spark, built_tables, output, batch_size=100
        ),
        expected,
    )
    assert scrape_spy.call_count == len(totals) - 3


@pytest.mark.parametrize("max_hosts", [fetch_log.MAX_FILTERED_HOSTS, 1])
def test_sku_match_finds_search_result_on_another_host(
    spark, tmp_path, monkeypatch, max_hosts
):
    monkeypatch.setattr(fetch_log, "MAX_FILTERED_HOSTS", max_hosts)
    builder = Shop()
    other_host_url = "https://fir.example/item/pad"
    builder.price_line("Acme", "A-1", "Pad", None, None)
    builder.rival_fetch(
        search_url("birch", "A-1"),
        search_page(items=["pad"]).replace("item/pad", other_host_url),
    )
    builder.rival_fetch(other_host_url, item_page("Pad", "A-1", "", "$1"))
    assert hits.competitor_sku_match(spark, builder.write(tmp_path)).first()[:3] == (
        "A-1",
        other_host_url,
        True,
    )


def test_archive_deduplicates_heavily_duplicated_fetch(
    spark, data, output, monkeypatch
):
    monkeypatch.setattr(archive, "ROWS_PER_FILE", 3)
    log_df = spark.createDataFrame(
        data.rival_pages + data.rival_pages[:1] * 2000, TABLE_SCHEMAS["rival_pages"]
    )
    assert_same_rows(
        archive.archive_fetches(log_df, output).select(log_df.columns),
        data.rival.fetches,
    )


@pytest.mark.parametrize(
    ("job", "table", "schema"),
    [
        (updates.price_list_upsert, "merged_price_list", PRICE_LINE_SCHEMA),
        (store.product_store_refresh, "current_products", PRODUCT_SCHEMA),
        (lookup.lookup_price_upsert, "lookup_prices", lookup.LOOKUP_PRICE_SCHEMA),
    ],
)
def test_merge_is_idempotent(spark, built_tables, output, job, table, schema):
    expected = to_sorted_tuples(
        job(spark, built_tables, output)
        .where("action != 'deleted'")
        .select(schema.names)
    )
    assert {row.action for row in job(spark, built_tables, output).collect()} == {
        "unchanged"
    }
    assert_same_rows(SnapshotStore(spark, f"{output}/{table}", schema).read(), expected)


def test_merged_price_list_is_readable_by_downstream_job(spark, built_tables, output):
    merged_df = updates.price_list_upsert(spark, built_tables, output)
    named_df = names.unique_product_names(
        spark, {"price_list": f"{output}/merged_price_list"}
    )
    assert_same_rows(
        named_df.select(PRICE_LINE_SCHEMA.names),
        merged_df.select(PRICE_LINE_SCHEMA.names),
    )
    assert named_df.select("line_no").distinct().count() == merged_df.count()


def test_compaction_writes_one_file_per_category(
    spark, built_tables, data, output, written
):
    files = store.product_store_compaction(spark, built_tables, output).inputFiles()
    categories = {record.category_name for record in data.records.values()}
    assert len(files) == len({Path(file).parent for file in files}) == len(categories)
    assert written("rows_without_url") == [
        row for row in data.product_rows if row.url is None
    ]


def test_validation_writes_each_row_to_exactly_one_table(
    spark, built_tables, data, output, written
):
    store.product_record_validation(spark, built_tables, output)
    valid_rows = written("valid_products")
    invalid_rows = written("faulty_products")
    assert sorted(row[0] for row in valid_rows + invalid_rows) == [
        row.line_no for row in data.product_rows
    ]
    assert valid_rows and {row[:-1] for row in invalid_rows} <= set(data.product_rows)


def test_retryable_and_exhausted_urls_are_written_separately(
    spark, built_tables, output, written
):
    queue = failures.refetch_queue(spark, built_tables, output).collect()
    assert written("errors") == [
        ("fetch", search_url("fir", "ZZ999999"), "retries_used_up")
    ]
    assert len(written("retry_frontier")) == len(queue) - 1


def test_late_arriving_rows_modify_only_their_archive_partition(
    spark, built_tables, data, output
):
    log_df = Tables(spark, built_tables).read("rival_pages")
    late_row = data.rival.fetches[0]
    archive.page_archive_load(
        spark,
        {"rival_pages": log_df.where(col("fetch_id") != late_row.fetch_id)},
        output,
    )
    files_before = set(Path(output).rglob("*.parquet"))
    for _ in range(2):
        archive.page_archive_load(spark, built_tables, output)
    (added,) = set(Path(output).rglob("*.parquet")) ^ files_before
    assert added.parent == Path(
        output,
        "archive",
        f"site={late_row.site}",
        f"fetch_day={late_row.fetched_at.date()}",
    )
    assert_same_rows(
        Tables(spark, {"rival_pages": f"{output}/archive"}).read("rival_pages"),
        data.rival.fetches,
    )


def test_retention_preserves_input_and_is_atomic_and_idempotent(
    spark, built_tables, data, output
):
    input_path = f"{output}/archive"
    retained_path = f"{output}/retained_archive"
    archive.page_archive_load(spark, built_tables, output)
    input_files = set(Path(input_path).rglob("*"))
    retained = archive.page_archive_retention(
        spark, {}, output, archive=input_path, days=0
    ).collect()
    assert set(Path(input_path).rglob("*")) == input_files
    assert len(retained) < len(data.rival.fetches) and {
        row.url for row in retained
    } == {f.url for f in data.rival.fetches}
    assert list(Path(retained_path).glob("version-*/site=*/fetch_day=*/*.parquet"))

    superseded = {
        row.path.removeprefix("file:")
        for row in spark.read.parquet(f"{output}/superseded_files").collect()
    }
    assert superseded == {
        str(file) for file in input_files if file.suffix == ".parquet"
    }

    with stopped_at(FileSystemPath, "move_to", 1):
        archive.page_archive_retention(spark, {}, output, archive=input_path, days=99)
    expected_fetches = [
        fetch
        for fetch in data.rival.fetches
        if fetch.fetch_id in {row.fetch_id for row in retained}
    ]
    assert_same_rows(
        Tables(spark, {"rival_pages": retained_path}).read("rival_pages"),
        expected_fetches,
    )
    assert_same_rows(
        archive.page_archive_retention(
            spark, {}, output, archive=retained_path, days=0
        ),
        retained,
    )
    assert len(list(Path(retained_path).glob("version-*"))) == 1


def test_incremental_price_history_matches_full_rebuild(
    spark, built_tables, data, output
):
    log_df = Tables(spark, built_tables).read("shop_pages")
    is_late = col("url").contains("AB-") & (col("fetch_id") % 2 == 0)
    history.product_price_history(spark, {"shop_pages": log_df.where(~is_late)}, output)
    is_replayed = col("fetch_id") % 5 == 0
    merged_df = history.product_price_history(
        spark, {"shop_pages": log_df.where(is_late | is_replayed)}, output
    )
    assert_same_rows(merged_df, shop.product_price_history(data))
