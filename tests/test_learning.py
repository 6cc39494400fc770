"""Tests for the machine learning jobs on synthetic data with known ground truth."""

import json
import random
import time
from itertools import product

import pytest
from pyspark.sql.functions import col, floor, format_string, lit

from pricelens.operators import joins
from pricelens.operators.graphs import chain_ends
from pricelens.plans.catalogue.suggestions import category_suggestion
from pricelens.plans.competitors.estimates import competitor_price_estimate
from pricelens.plans.competitors.extraction import site_profile_extraction
from pricelens.plans.competitors.redesigns import (
    extract_candidate_prices,
    find_pages_without_price,
    price_place_learning,
)
from pricelens.plans.matching import master
from pricelens.plans.matching.master import product_master_resolution
from pricelens.plans.matching.scoring import match_scoring
from pricelens.profiles import parse_profile
from pricelens.sources.tables import Tables
from tests.brute_force.tables import group
from tests.small_shop import (
    Shop,
    item_page,
    item_url,
    product_url,
    search_page,
    search_url,
)


def test_category_training_excludes_holdout_rows(spark, tmp_path, output):
    shop = Shop()
    kinds = {"Brakes": "Pad", "Cooling": "Hose", "Engine": "Piston"}
    for colour, (category, kind) in product(
        ["Red", "Blue", "Steel", "Black"] * 5, kinds.items()
    ):
        shop.add("catalogue_rows", category, None, f"Acme {kind} {colour}", None)
    for line_no, category, name in (
        (1000, "Only held out", "Hose"),
        (1001, "Other", "PISTON, new"),
        (1002, None, "?"),
    ):
        shop.rows["catalogue_rows"].append((line_no, category, None, name, None))
    rows = category_suggestion(spark, shop.write(tmp_path), output).collect()
    assert all(
        kinds[row.suggested_category].lower() in row.product_name.lower()
        for row in rows
        if row.line_no != 1002
    )
    assert spark.read.parquet(f"{output}/category_accuracy").collect() == [
        (13, 12 / 13)
    ]


def test_large_vocabulary_is_not_truncated(spark, output):
    word_id = floor(col("id") / 2)
    catalogue_df = spark.range(260_000).select(
        col("id").alias("line_no"),
        format_string("Category %d", word_id % 10).alias("category_name"),
        lit("").alias("sub_category"),
        format_string("model%d", word_id).alias("product_name"),
        lit("").alias("url"),
    )
    category_suggestion(spark, {"catalogue_rows": catalogue_df}, output)
    assert spark.read.parquet(f"{output}/category_accuracy").collect() == [
        (52_000, 1.0)
    ]


def test_price_estimates_are_unaffected_by_outliers_and_holdout_rows(
    spark, tmp_path, output
):
    shop = Shop()
    ratios = {"Acme": 0.8, "Böck": 1.25, "Rare": 0.8, None: 0.8}
    for i, brand in enumerate(["Acme"] * 30 + ["Böck"] * 15 + ["Rare", None]):
        shop.price_line(brand, f"S{i}", None, None, "100")
        is_outlier = (
            i % 7 == 0 or brand == "Rare" or shop.rows["price_list"][-1][0] % 5 == 0
        )
        shop.rival_fetch(
            search_url("fir", f"S{i}"),
            search_page(f"${100 * ratios[brand] * (100 if is_outlier else 1)}"),
        )
    brand_by_sku = {line[2]: line[1] for line in shop.rows["price_list"]}
    for row in competitor_price_estimate(spark, shop.write(tmp_path), output).collect():
        assert row.estimate == pytest.approx(
            100 * ratios[brand_by_sku[row.oemsku]] if row.site == "fir" else 100
        )


def test_matches_outscore_non_matches_despite_label_noise(spark, tmp_path, output):
    shop, rng = Shop(), random.Random(1)
    for number in range(60):
        sku = f"AB-{1000 + 11 * number}"
        name = f"Acme Pad Model{number} Front"
        shop.price_line("Acme", sku, name, None, "50")
        shop.rival_fetch(
            search_url("birch", sku),
            search_page(items=[f"same{number}", f"other{number}"]),
        )
        shop.rival_fetch(
            item_url(f"same{number}"),
            item_page(name.upper(), sku.lower() * (number % 2), "", "$52"),
        )
        shop.rival_fetch(
            item_url(f"other{number}"),
            item_page(name.replace("Front", "Rear"), "ZZ-1", "", "$49"),
        )
        for kind in ("same", "other"):
            shop.add(
                "match_reviews",
                sku,
                item_url(f"{kind}{number}"),
                (kind == "same") != (rng.random() < 0.1),
            )
    scores = group(
        match_scoring(spark, shop.write(tmp_path), output).collect(),
        lambda row: "same" in row.url,
    )
    assert (
        min(row.score for row in scores[True])
        > 0.5
        > max(row.score for row in scores[False])
    )
    assert spark.read.parquet(f"{output}/match_quality").first().auc > 0.75


def test_new_price_selector_is_learned_and_usable_in_profile(spark, tmp_path, output):
    def render_redesigned_page(price):
        prices_html = f'<b class="was">$999</b><B CLASS="big now">{price}</B>'
        return f'<div class="card"><h2>Pad 2011</h2>{prices_html}</div><p>Node 12</p>'

    shop = Shop()
    for number in range(10, 20):
        if number < 16:
            shop.rival_fetch(search_url("fir", number), search_page(f"${number}.99"))
        shop.rival_fetch(
            search_url("fir", number),
            render_redesigned_page(f"${number + number % 2}.99"),
            100,
        )
    shop.rival_fetch(
        search_url("fir", "ask"), render_redesigned_page("Call for price"), 100
    )
    shop.rival_fetch(search_url("fir", "none"), search_page(), 100)
    shop.rival_fetch(search_url("elm", "other site"), render_redesigned_page("$5"), 100)
    folder = shop.write(tmp_path)

    rows = price_place_learning(spark, folder, output).collect()
    assert {row.search_term: row.price for row in rows} == {
        str(n): float(f"{n + n % 2}.99") for n in range(10, 20)
    }
    profile = parse_profile(json.dumps({"price": json.loads(rows[0].place)}))
    extracted_rows = site_profile_extraction(
        spark, {"folder": folder, "rival_profile": profile}
    ).collect()
    assert {(row.url, f"${row.price}") for row in rows} <= {
        (row.url, row.field_value) for row in extracted_rows
    }


def test_price_extraction_scales_to_many_candidate_selectors(spark, tmp_path):
    shop = Shop()
    shop.rival_fetch(
        search_url("fir", 1),
        "".join(f'<p id="row{n}">${n} for this one</p>' for n in range(1, 20_001)),
    )
    log = Tables(spark, shop.write(tmp_path)).rival_log()
    start_time = time.monotonic()
    prices = {
        row.price
        for row in extract_candidate_prices(
            find_pages_without_price(log), log
        ).collect()
        if "row" in row.place
    }
    assert prices == set(range(1, 20_001)) and time.monotonic() - start_time < 60


def test_entity_resolution_uses_identifiers_names_and_prices(spark, tmp_path, output):
    shop = Shop()
    pad_name = "Acme Brake Pad Front Ceramic"
    shop.price_line("Acme", "AB-100200", pad_name, None, "40")
    shop.price_line("Acme", "ab 100200", pad_name, None, "42")
    shop.price_line("Acme", "AB-777777", pad_name, None, "42")
    shop.price_line("Böck", "0012345", "Böck Radiator Hose Blue", None, "20")
    shop.price_line("Böck", "N/A", "Böck Shift Knob Steel", None, "70")
    shop.price_line("Acme", "N/A", "Acme Tow Strap", None, "9")
    for name, number, price in (
        ("Böck Radiator Hose Blue", "0012345", "$21"),
        ("Böck Shift Knob Steel", "", "$70"),
    ):
        shop.add(
            "product_rows",
            None,
            None,
            name,
            "1.2E4" * bool(number),
            None,
            price,
            None,
            None,
            product_url(number),
        )
    for sku in ("AB-100200", "0012345", "N/A"):
        shop.rival_fetch(
            search_url("birch", sku), search_page(items=["gift", "hose", "pad"])
        )
    shop.rival_fetch(item_url("gift"), item_page("Gift card", "N/A", "G-1", "$20"))
    shop.rival_fetch(
        item_url("hose"), item_page("Radiator Hose Blue | Böck", "", "", "$19")
    )
    shop.rival_fetch(
        item_url("pad"), item_page("Brake Pad Front", "AB100200 ", "B-5", "$45")
    )
    shop.rival_fetch(
        item_url("engine"), item_page("Zenith Crate Engine", "12345", "B-6", "$4,000")
    )

    masters = product_master_resolution(spark, shop.write(tmp_path), output).collect()
    members = group(
        spark.read.parquet(f"{output}/master_members").collect(),
        lambda member: member.master_id,
    )
    clusters = {
        frozenset(member.record_id.partition(":")[2] for member in rows)
        for rows in members.values()
    }
    assert clusters == {
        frozenset({"1", "4", item_url("pad")}),
        frozenset({"7"}),
        frozenset({"10", product_url("0012345"), item_url("hose")}),
        frozenset({"13", product_url("")}),
        frozenset({"16"}),
        frozenset({item_url("gift")}),
        frozenset({item_url("engine")}),
    }
    assert (
        "price_list:4",
        "Acme",
        "ab 100200",
        pad_name,
        42.0,
        None,
        45.0,
        2,
        0,
        1,
    ) in {row[:-1] for row in masters}


def test_entity_resolution_handles_skewed_and_unskewed_blocks(
    spark, tmp_path, monkeypatch
):
    shop = Shop()
    for sku, name, n_copies in (
        ("AB-100200", "Acme Brake Pad", 12),
        ("CD-345678", "Zenith Radiator Hose", 2),
    ):
        for _ in range(n_copies):
            shop.price_line("Acme", sku, name, None, "40")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    edge_dtypes = []
    monkeypatch.setattr(
        master, "chain_ends", lambda df: edge_dtypes.extend(df.dtypes) or chain_ends(df)
    )
    masters_df = product_master_resolution(spark, shop.write(tmp_path)).select(
        "master_id", "n_lines"
    )
    assert sorted(masters_df.collect()) == [("price_list:34", 12), ("price_list:40", 2)]
    assert edge_dtypes == [("node", "bigint"), ("next", "bigint")]
