from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from pricelens.schemas import LONG, TABLE_SCHEMAS, MissingColumnsError, schema
from pricelens.sources import scratch
from pricelens.sources.deliveries import land_files
from pricelens.sources.files import FileSystemPath
from pricelens.sources.sinks import write_csv
from pricelens.sources.sites import Sites
from pricelens.sources.stores import AppendStore, SnapshotStore, UpsertStore
from pricelens.sources.tables import Tables
from pricelens.streaming.shop import stream_catalogue_details, stream_insights_report
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.stops import stopped_at, stopped_while_renaming

ID_SCHEMA = schema(id=LONG)


def make_partially_failing_df(spark):
    """Return a DataFrame whose last row raises an error, causing a partial write."""
    failing_id = when(col("id") == 99, raise_error(lit("stopped"))).otherwise(col("id"))
    return spark.range(100, numPartitions=20).select(failing_id.alias("id"))


def test_csv_round_trip_preserves_rows(spark, built_tables, output):
    price_list = Tables(spark, built_tables).read("price_list")
    write_csv(price_list, f"{output}/list.csv")
    assert_same_rows(
        Tables(spark, {"price_list": f"{output}/list.csv"}).read("price_list"),
        price_list,
    )


def test_csv_columns_are_resolved_by_name_and_skus_remain_strings(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(
        "NOTE,OEMSKU,BRAND,DESCRIPTION,PRICE\r\nx,007,Acme,Pad,1.5\r\ny,1E3,,C:\\,call\r\n",
        "utf-8-sig",
    )
    expected = [
        (1, "Acme", "007", "Pad", None, Decimal("1.5")),
        (2, None, "1E3", "C:\\", None, None),
    ]
    assert_same_rows(Tables(spark, {"price_list": path}).read("price_list"), expected)


def test_catalogue_csv_is_read_as_latin_1_and_header_is_skipped(spark, tmp_path):
    path = tmp_path / "catalogue.csv"
    path.write_text(
        'Rayon,Famille,Nom,Adresse\nIntérieur,Knobs,"3"" knob,\nred",u\n', "latin-1"
    )
    expected = [(1, "Intérieur", "Knobs", '3" knob,\nred', "u")]
    assert_same_rows(
        Tables(spark, {"catalogue_rows": path}).read("catalogue_rows"), expected
    )


def test_missing_columns_raise_error(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("BRAND,PRICE,DESCRIPTION\nAcme,1.50,Pad\n")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    for source in (tmp_path / "prices.csv", spark.range(1)):
        with pytest.raises(MissingColumnsError, match="oemsku"):
            Tables(spark, {"price_list": source}).read("price_list")
    with pytest.raises(MissingColumnsError, match="oemsku"):
        Tables(spark, {"price_list": tmp_path / "other"}).check_columns("price_list")


def test_missing_store_reads_as_empty(spark, tmp_path):
    for inputs in (tmp_path, {}):
        df = Tables(spark, inputs).read_or_empty("product_rows")
        assert df.isEmpty() and df.schema == TABLE_SCHEMAS["product_rows"]


def test_read_or_empty_resolves_glob_paths(spark, built_tables):
    assert (
        not Tables(spark, {"product_rows": f"{built_tables}/product_r*"})
        .read_or_empty("product_rows")
        .isEmpty()
    )


def test_append_is_atomic(spark, output):
    store = AppendStore(spark, output, ID_SCHEMA)
    store.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.append(make_partially_failing_df(spark))
    assert to_sorted_tuples(store.append_missing(spark.range(3), ["id"])) == [(2,)]
    assert to_sorted_tuples(store.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("left_out", ["_COMMITTED", "part-00001"])
@pytest.mark.parametrize(
    ("kind", "write"), [(AppendStore, "append"), (SnapshotStore, "publish")]
)
def test_partial_commit_is_not_visible_to_readers(spark, output, kind, write, left_out):
    def write_batch(first_id):
        df = spark.range(first_id, first_id + 2, numPartitions=2).selectExpr(
            "id", "'1'", "'$1'", "'u'"
        )
        getattr(kind(spark, output, TABLE_SCHEMAS["lookup_rows"]), write)(
            df.toDF(*TABLE_SCHEMAS["lookup_rows"].names)
        )

    def read_line_numbers():
        return sorted(
            row.line_no
            for row in Tables(spark, {"lookup_rows": output})
            .read("lookup_rows")
            .collect()
        )

    write_batch(0)
    with stopped_while_renaming(lambda file: left_out not in file.name):
        write_batch(2)
    assert list(Path(output).glob("*00000002/part-00000*")) and read_line_numbers() == [
        0,
        1,
    ]
    write_batch(2)
    assert read_line_numbers() == ([0, 1, 2, 3] if kind is AppendStore else [2, 3])


def test_adopt_commits_unmarked_store_but_skips_later_partial_batch(spark, output):
    store = AppendStore(spark, output, ID_SCHEMA)
    for batch_no in (1, 2, 3):
        spark.range(batch_no, batch_no + 1).write.parquet(
            f"{output}/batch={batch_no:08}"
        )
    assert not store.exists()
    with stopped_at(FileSystemPath, "write_text", call=2):
        store.adopt()
    assert store.adopt() == [1, 2]
    with stopped_while_renaming(lambda file: "_COMMITTED" not in file.name):
        store.append(spark.range(7, 9))
    assert store.adopt() == [] and to_sorted_tuples(store.read()) == [(1,), (2,), (3,)]


def test_table_partitioned_by_batch_date_needs_no_commit_markers(
    spark, built_tables, output
):
    df = Tables(spark, built_tables).read("lookup_rows")
    df.write.parquet(f"{output}/batch=20250317")
    assert_same_rows(Tables(spark, {"lookup_rows": output}).read("lookup_rows"), df)


def test_line_numbers_increase_across_appends(spark, output):
    store = AppendStore(spark, output, schema(line_no=LONG, id=LONG))
    first, second = (
        {row.line_no for row in store.append(spark.range(20)).collect()}
        for _ in range(2)
    )
    assert len(first) == len(second) == 20 and max(first) < min(second)


def test_append_missing_does_not_scan_already_checked_batches(spark, output):
    store = AppendStore(spark, output, schema(line_no=LONG, id=LONG))
    store.append(spark.range(20))
    latest = store.append(spark.range(20, 21)).first()
    for file in Path(output, "batch=00000001").glob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    (added,) = store.append_missing(
        spark.range(20, 22), ["id"], checked_up_to=1
    ).collect()
    assert added.id == 21 and added.line_no > latest.line_no


def test_line_numbering_continues_after_empty_batches(spark, output):
    store = AppendStore(spark, output, schema(line_no=LONG, id=LONG))
    line_numbers = [
        row.line_no
        for size in (0, 1, 0, 0, 0, 1)
        for row in store.append(spark.range(size)).collect()
    ]
    assert line_numbers[0] < line_numbers[1]


def test_replacing_iteration_state_deletes_previous_files(spark):
    state = scratch.IterationState()
    initial_df = state.replace(spark.range(3))
    folder = Path(urlparse(initial_df.inputFiles()[0]).path).parent
    assert folder.exists()
    assert (
        state.replace(initial_df.where("id > 0")).count() == 2 and not folder.exists()
    )


def test_snapshot_is_replaced_only_after_write_and_validation_succeed(spark, output):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    store = SnapshotStore(spark, output, ID_SCHEMA)
    store.publish(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.publish(make_partially_failing_df(spark))
    with pytest.raises(ValueError, match="5 rows"):
        store.publish(spark.range(5), check=fail_validation)
    assert to_sorted_tuples(store.read()) == [(0,)]
    store.publish(store.read().select((col("id") + 1).alias("id")))
    assert to_sorted_tuples(store.read()) == [(1,)]


def test_upserts_keep_latest_value_across_compactions(spark, output):
    store = UpsertStore(
        spark, output, schema(id=LONG, value=LONG), ["id"], compact_after=2
    )
    for step in range(5):
        store.upsert(
            spark.range(step, step + 2).withColumn("value", lit(step).cast("bigint"))
        )
    assert to_sorted_tuples(store.read()) == [(key, min(key, 4)) for key in range(6)]
    assert len({Path(file).parent for file in store.read().inputFiles()}) == 1


def test_streamed_product_store_is_readable_as_batch_input(spark, built_tables, output):
    added = stream_catalogue_details(
        spark, built_tables, output, files_per_batch=99, state_partitions=2
    )
    initial_df = Tables(spark, built_tables).read("product_rows")
    path = f"{output}/streamed_products"
    tables = Tables(spark, {"product_rows": path})
    max_line_no = max(row.line_no for row in initial_df.collect())
    records = added.select(initial_df.columns[1:]).orderBy("url").collect()
    tables.check_columns("product_rows")
    expected = [
        *initial_df.collect(),
        *(
            (line_no, *record)
            for line_no, record in enumerate(records, max_line_no + 1)
        ),
    ]
    assert records and to_sorted_tuples(
        tables.read("product_rows")
    ) == to_sorted_tuples(expected)
    with pytest.raises(ValueError, match="may be revised"):
        stream_insights_report(spark, {"product_rows": path})
    with pytest.raises(ValueError, match="cannot stand for"):
        Tables(spark, {"lookup_rows": path}).read("lookup_rows")


def test_land_files_preserves_file_contents(spark, built_tables, output):
    deliveries = Tables(spark, built_tables).read("catalogue_files")
    contents = sorted(
        file.read_bytes() for file in Path(land_files(deliveries, output)).iterdir()
    )
    assert contents == sorted(bytes(row.body) for row in deliveries.collect())


@pytest.mark.parametrize(
    "sites", [[], [("a", "a/", "a?")], [("a", None, "a?{}")], [("a", "a/", "a?{}")] * 2]
)
def test_invalid_site_registry_raises_error(spark, sites):
    with pytest.raises(ValueError):
        Sites.from_table(spark.createDataFrame(sites, TABLE_SCHEMAS["rival_sites"]))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
