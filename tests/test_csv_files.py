"""Tests for CSV ingestion and export: all file content is preserved, reported as an error or rejected."""

import csv
from pathlib import Path

import pytest

from pricelens.plans.competitors.lookup import competitor_number_lookup
from pricelens.plans.price_list.names import price_file_naming, unique_product_names
from pricelens.plans.result_files import HEADERS, result_csv_export
from pricelens.schemas import MissingColumnsError
from pricelens.sources.tables import Tables
from tests.brute_force.tables import group
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.small_shop import Shop, lookup_page, lookup_url

EDGE_CASE_VALUES = [
    'a,"b"\\',
    "two\r\nlines\n",
    "ends in\r",
    " 007 ",
    "N/A",
    "#1",
    "null",
    "\N{BOM}备注😀",
    '"',
    "\t",
    "\0",
    "",
]


def records(folder):
    """Return the header and data rows of a folder's CSV part files, which must all share the same header."""
    headers, rows = set(), []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
@pytest.mark.parametrize("note", ["plain", 'a "b",\r\nc\nd'])
def test_price_list_round_trip_preserves_headers_and_values(
    spark, tmp_path, output, line_end, quoting, note
):
    header = [
        "OEMSKU",
        "DESCRIPTION",
        "PRICE",
        "List Price",
        "COST",
        "备注",
        "Größe",
        "a.b",
        "a.b",
        "Note",
    ]
    rows = [
        ["007", "Pad", "$1,234.50", "9", "12.345", "好", " XL ", "", "2", note],
        ["008", "Pad", "1.5", "", "3.100", "", "", "1", "", ""],
    ]
    with (tmp_path / "prices.csv").open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerows([header, *rows, [], ["x"] * 11, ["y", "z"]])
    named_df = unique_product_names(
        spark, {"price_list": tmp_path / "prices.csv"}, output
    )

    written_header, written_rows = records(f"{output}/named_price_list.csv")
    assert written_header == ["line_no", *header, "modified_name"]
    assert sorted(written_rows) == [
        ["1", *rows[0], "Pad - 007"],
        ["2", *rows[1], "Pad - 008"],
    ]
    assert [str(row[4:6]) for row in sorted(named_df.collect())] == [
        "(None, None)",
        "(Decimal('3.10'), Decimal('1.50'))",
    ]
    errors = [
        (key.replace('"', "")[:6], reason)
        for _, key, reason in to_sorted_tuples(spark.read.parquet(f"{output}/errors"))
    ]
    assert errors == [
        ("1", "unreadable_list_price"),
        ("1", "unreadable_unit_cost"),
        ("3: x,x", "wrong_field_count"),
        ("4: y,z", "wrong_field_count"),
    ]


def test_price_list_columns_are_not_resolved_by_position(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("SKU,Name,Maker\nS1,pad,Acme\n")
    with pytest.raises(MissingColumnsError):
        Tables(spark, {"price_list": tmp_path / "prices.csv"}).read("price_list")


def test_raises_on_malformed_records_without_error_table(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("BRAND,OEMSKU,DESCRIPTION\nA,1,Pad,surplus\n")
    with pytest.raises(ValueError, match="wrong_field_count.*surplus"):
        Tables(spark, {"price_list": tmp_path / "prices.csv"}).read("price_list")


def test_line_numbers_follow_file_name_and_position_across_input_splits(
    spark, tmp_path
):
    folder = tmp_path / "prices.csv"
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    folder.mkdir()
    for part, numbers in enumerate([range(1, 3), range(3, 1000)]):
        (folder / f"part-{part}.csv").write_text(
            "BRAND,OEMSKU,DESCRIPTION\n" + "".join(f"A,{n},x\n" for n in numbers)
        )
    price_list_df = Tables(session, {"price_list": folder}).read("price_list")
    assert sorted(price_list_df.select("line_no", "oemsku").collect()) == [
        (n, str(n)) for n in range(1, 1000)
    ]
    assert len(price_list_df.inputFiles()) > 4


@pytest.mark.parametrize(
    "other", ["OEMSKU,BRAND,DESCRIPTION", "BRAND,OEMSKU,DESCRIPTION,PRICE"]
)
def test_rejects_files_with_mismatched_headers(spark, tmp_path, other):
    (tmp_path / "a.csv").write_text("BRAND,OEMSKU,DESCRIPTION\n" + "A,1,x\n" * 20)
    (tmp_path / "b.csv").write_text(f"{other}\n")
    with pytest.raises(ValueError, match="different headers"):
        Tables(spark, {"price_list": f"{tmp_path}/*.csv"}).read("price_list")


@pytest.mark.parametrize(
    ("encoding", "is_named"), [("latin-1", False), ("utf-8", True)]
)
def test_uses_default_or_configured_encoding_without_autodetection(
    spark, tmp_path, encoding, is_named
):
    (tmp_path / "catalogue.csv").write_text("A,B,C,D\nx,y,CAFÉ® Ø½ in,u\n", encoding)
    encoding_option = {"catalogue_rows.encoding": encoding} if is_named else {}
    inputs = {"catalogue_rows": tmp_path / "catalogue.csv"} | encoding_option
    assert (
        Tables(spark, inputs).read("catalogue_rows").first().product_name
        == "CAFÉ® Ø½ in"
    )


def test_exports_preserve_edge_case_text_and_are_valid_lookup_input(
    spark, tmp_path, output
):
    shop = Shop()
    for text in [*EDGE_CASE_VALUES, None]:
        shop.add("product_rows", *[text] * 9)
    shop.rival_fetch(lookup_url(" 007 "), lookup_page("$5"))
    folder = shop.write(tmp_path)

    expected = [[text] * 9 for text in [*EDGE_CASE_VALUES, ""]]
    assert_same_rows(
        result_csv_export(spark, folder, output),
        [("products", cells) for cells in expected],
    )
    header, written_rows = records(f"{output}/products.csv")
    assert header == list(HEADERS["products"]) and sorted(written_rows) == sorted(
        expected
    )
    assert records(f"{output}/unmatched.csv") == (
        ["Omesku ID", "Part Number", "SKU", "URL"],
        [],
    )
    prices_df = competitor_number_lookup(
        spark, {"folder": folder, "product_rows": f"{output}/products.csv"}
    )
    assert dict(prices_df.drop("url").collect()) == dict.fromkeys(
        EDGE_CASE_VALUES[:-1]
    ) | {" 007 ": "$5"}


def test_price_file_naming_preserves_header_and_row_order_per_file(
    spark, built_tables, output
):
    named_rows = price_file_naming(spark, built_tables, output).collect()
    for file_id, rows in group(sorted(named_rows), lambda row: row.file_id).items():
        (folder,) = Path(output, "named_files").glob(
            f"file=Updated_id{file_id}_*/file_id={file_id}"
        )
        header, written_rows = records(folder)
        assert header == [*rows[0].header, "Modified Product Name"]
        assert written_rows == [[*row.cells, row.modified_name or ""] for row in rows]
    reason_counts_df = (
        spark.read.parquet(f"{output}/naming_quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "missing_column": 5,
        "wrong_field_count": 1,
    }


def test_large_price_file_is_processed_in_parallel_and_written_as_ordered_part_files(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        [str(n), f"Disc {n}", f"Disc {n}"] if n % 3 else [str(n), "Pad", f"Pad - {n}"]
        for n in range(1, 40_000)
    ]
    lines = [f"{sku},{description}" for sku, description, _ in rows]
    lines.insert(15_000, '"OEMSKU",DESCRIPTION')
    inbox.mkdir()
    (inbox / "prices.csv").write_text("\n".join(["OEMSKU,DESCRIPTION", *lines]))
    named_df = price_file_naming(session, {}, output, files=str(inbox))
    (folder,) = Path(output, "named_files").glob("file=Updated_prices.csv/*")
    assert len(list(folder.glob("part-*"))) == 4
    assert records(folder) == (["OEMSKU", "DESCRIPTION", "Modified Product Name"], rows)
    assert len(named_df.inputFiles()) > 1
    assert sorted(named_df.select("record_no", "modified_name").collect()) == [
        (int(sku), name) for sku, _, name in rows
    ]


def test_invalid_utf8_names_are_quarantined_and_not_treated_as_duplicates(
    spark, tmp_path, output
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "old list.csv").write_text(
        "OEMSKU,DESCRIPTION\n1,Grö\n2,Grü\n3,Pad\n", "latin-1"
    )
    named_df = price_file_naming(spark, {}, output, files=str(tmp_path / "inbox"))
    assert to_sorted_tuples(named_df.select("record_no", "modified_name")) == [
        (3, "Pad")
    ]
    quarantined_rows = to_sorted_tuples(
        spark.read.parquet(f"{output}/naming_quarantine").drop("file_id")
    )
    assert quarantined_rows == [
        ("old list.csv", 1, "1,Grö", "invalid_utf8"),
        ("old list.csv", 2, "2,Grü", "invalid_utf8"),
    ]
