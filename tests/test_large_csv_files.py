"""Tests for reading a CSV file in byte-range splits and merging output part files into a single file."""

import csv
import io
import random
from pathlib import Path

import pytest

from pricelens.plans.price_list.distinct_names import price_file_distinct_names
from pricelens.plans.price_list.updates import price_file_load
from pricelens.schemas import MissingColumnsError
from pricelens.sources import csv_records as reader
from pricelens.sources.csv_records import parse_csv_records, read_file_lines
from pricelens.sources.csv_tables import read_records
from pricelens.sources.sinks import write_csv_file
from pricelens.sources.tables import Tables
from tests.compare import to_sorted_tuples

# Fields as they appear on disk. Some contain an unescaped quote, and some embed text that resembles full records.
RAW_CSV_FIELDS = [
    "",
    "x",
    '""',
    '3" knob',
    "é😀",
    '"a,b"',
    '"\n"',
    '"x\r\n\r\n""y"""',
    '""""',
    '"1,2\n3,""4""\n,"',
    "\\",
    " ",
]


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def parse_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@pytest.mark.parametrize("block_bytes", [397, 1 << 20])
def test_records_and_numbering_are_independent_of_split_boundaries(
    spark, tmp_path, block_bytes
):
    rng, expected = random.Random(1), []
    for name, n_lines in (("a.csv", 400), ("b.csv", 30)):
        lines = [
            ",".join(rng.choices(RAW_CSV_FIELDS, k=rng.randrange(5)))
            for _ in range(n_lines)
        ]
        lines.insert(20, 'long,"' + "no quote in many blocks,\n" * 60 + '",end')
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines) + "last"
        (tmp_path / name).write_text(text, "utf-8-sig", newline="")
        records = [[field or None for field in record] for record in parse_csv(text)]
        expected += [
            (name, record_no, fields, records[0])
            for record_no, fields in enumerate(records, 1)
        ]
    lines = read_file_lines(
        create_session_with_split_size(spark, block_bytes), str(tmp_path)
    )
    parsed_df = parse_csv_records(lines).selectExpr(
        "substring_index(file, '/', -1)", "record_no", "fields", "header"
    )
    assert to_sorted_tuples(parsed_df) == to_sorted_tuples(expected)
    assert (lines.rdd.getNumPartitions() > 20) == (block_bytes == 397)


def test_invalid_utf8_and_unclosed_quotes_do_not_drop_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reader, "MAX_RECORD_BYTES", 12)
    # Deliberately corrupted for the test.
    (tmp_path / "a.csv").write_bytes(
        b'A,B\nGr\xf6,"1\n2"\n"far too\nlong",yes\nok,3\n4,"never\nclosed'
    )
    parsed_df = parse_csv_records(read_file_lines(spark, str(tmp_path))).select(
        "record_no", "record", "problem"
    )
    assert to_sorted_tuples(parsed_df) == [
        (1, "A,B", None),
        (2, 'Grö,"1\n2"', "invalid_utf8"),
        (3, '"far too', "unclosed_quote"),
        (3, 'long",yes', "unclosed_quote"),
        (4, "ok,3", None),
        (5, '4,"never', "unclosed_quote"),
        (5, "closed", "unclosed_quote"),
    ]


def test_single_input_file_is_loaded_by_multiple_tasks(spark, tmp_path, output):
    session = create_session_with_split_size(spark, 4000)
    inbox = tmp_path / "inbox"
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "4000")
    inbox.mkdir()
    (inbox / "prices.csv").write_text(
        "OEMSKU,DESCRIPTION\n" + "".join(f'{n:04},"pad\n{n}"\n' for n in range(2000))
    )
    prices_df = price_file_load(session, {}, output, files=str(inbox))
    assert to_sorted_tuples(prices_df.select("oemsku", "description")) == [
        (f"{n:04}", f"pad\n{n}") for n in range(2000)
    ]


def test_large_price_list_is_written_as_single_file_with_distinct_names(
    spark, tmp_path, output
):
    rows = [[f"{n % 7:03}", ' two\r\nlines, "x" ', f"note {n}"] for n in range(1500)]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([["OEMSKU", "DESCRIPTION", "Größe"], *rows])
    input_path = tmp_path / "spring list.csv"
    output_path = Path(output, "Updated_spring list.csv")
    # The last two records are deliberately malformed.
    input_path.write_bytes(
        content := buffer.getvalue().encode() + b"1,Gr\xfc,x\r\n2,short\r\n"
    )
    output_path.parent.mkdir(parents=True)
    output_path.write_text("an earlier, longer result\n" * 10_000)

    named_df = price_file_distinct_names(
        create_session_with_split_size(spark, 8000), {}, output, file=str(input_path)
    )
    expected_names = [
        f"{row[1]} - {row[0]}" + f" ({n // 7 + 1})" * (n >= 7)
        for n, row in enumerate(rows)
    ]
    header, *output_rows = parse_csv(output_path.read_bytes().decode())
    assert header == ["OEMSKU", "DESCRIPTION", "Größe", "Modified Product Name"]
    assert output_rows == [[*row, name] for row, name in zip(rows, expected_names)]
    assert sorted(named_df.select("record_no", "modified_name").collect()) == list(
        enumerate(expected_names, 1)
    )
    assert to_sorted_tuples(spark.read.parquet(f"{output}/naming_quarantine")) == [
        ("spring list.csv", 1501, "1,Grü,x", "invalid_utf8"),
        ("spring list.csv", 1502, "2,short", "wrong_field_count"),
    ]
    assert input_path.read_bytes() == content and not list(Path(output).glob("_parts*"))


def test_existing_name_column_is_overwritten_for_latin_1_input(spark, tmp_path, output):
    input_path = tmp_path / "prices[1].csv"
    header = "OEMSKU,Modified Product Name,DESCRIPTION,NOTE\n"
    input_path.write_text(
        header
        + '"01","old,\nname",Größe,""\n02,,Größe,3" knob\n03,old,"a,b",\n04,old,,\n',
        "latin-1",
    )
    named_df = price_file_distinct_names(
        spark, {"price_list.encoding": "latin-1"}, output, file=str(input_path)
    )
    assert Path(output, "Updated_prices[1].csv").read_text("utf-8") == (
        header
        + '"01",Größe - 01,Größe,""\n02,Größe - 02,Größe,3" knob\n03,"a,b","a,b",\n04,,,\n'
    )
    assert [row.modified_name for row in sorted(named_df.collect())] == [
        "Größe - 01",
        "Größe - 02",
        "a,b",
        None,
    ]


def test_literal_path_takes_precedence_over_glob(spark, tmp_path):
    def read_skus(name):
        prices_df = (
            Tables(spark, {"price_list": tmp_path / name})
            .sheet("price_list", required=["oemsku"])
            .rows
        )
        return sorted((row.line_no, row.oemsku) for row in prices_df.collect())

    for name, sku in (
        ("list[1] 5%.csv", "bracketed"),
        ("list1 5%.csv", "one"),
        ("list2 5%.csv", "two"),
    ):
        (tmp_path / name).write_text(f"OEMSKU\n{sku}\n")
    assert read_skus("list[1] 5%.csv") == [(1, "bracketed")]
    assert read_skus("list[12] 5%.csv") == [(1, "one"), (2, "two")]


def test_missing_description_column_raises(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("OEMSKU\n1\n")
    with pytest.raises(MissingColumnsError, match="description"):
        price_file_distinct_names(spark, {"price_list": tmp_path / "prices.csv"})


def test_writes_ordered_part_files_when_filesystem_cannot_concatenate(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lists.link./all", tmp_path.as_uri()
    )
    session = create_session_with_split_size(spark, 1 << 20)
    path = "viewfs://lists/all/list.csv"
    input_df = (
        session.range(1, 200)
        .repartition(3)
        .selectExpr("id as record_no", "concat(id, ',x') as record")
    )
    write_csv_file(["a,b", "c"], input_df, path)
    header, records_df = read_records(spark, path)
    assert (
        header == ["a,b", "c"] and len(list((tmp_path / "list.csv").glob("part-*"))) > 1
    )
    assert sorted(records_df.select("record_no", "cells").collect()) == [
        (n, [str(n), "x"]) for n in range(1, 200)
    ]
