"""Landing, parsing and idempotent loading of CSV files delivered by third parties.

Spark's CSV reader applies one schema to all files and does not expose a record's position in its
file. Each delivery has its own header, and later records override earlier ones, so deliveries are
read by :mod:`pricelens.sources.csv_records`, which also splits a large file across many tasks.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    pmod,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricelens.functions.urls import percent_decode
from pricelens.operators.counting import with_running_sum
from pricelens.schemas import LONG, TEXT, schema
from pricelens.sources.csv_records import parse_csv_records, read_file_lines
from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import materialize
from pricelens.sources.stores import AppendStore
from pricelens.sources.tables import Tables

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LANDED_NAME_PATTERN = r"\Aid(-?[0-9]+)_at(-?[0-9]+)\.csv\z"
# Approximate number of new files per batch, which bounds the size of the file id filter.
_FILES_PER_LOAD = 20_000

QUARANTINE_SCHEMA = schema(
    file_id=LONG, file_name=TEXT, record_no=LONG, record=TEXT, reason=TEXT
)
LOADED_FILES_SCHEMA = schema(
    file_id=LONG,
    file_name=TEXT,
    header_problem=TEXT,
    n_accepted=LONG,
    n_quarantined=LONG,
)


def landed_file_name() -> Column:
    """Return the ``file_name`` that :func:`land_files` assigns to a delivery."""
    return format_string("id%d_at%d.csv", "file_id", unix_micros("received_at")).alias(
        "file_name"
    )


def land_files(deliveries: DataFrame, folder: str) -> str:
    """Write each ``body`` unchanged to a file named after its ``file_id`` and ``received_at``."""
    location = FileSystemPath(deliveries.sparkSession, folder)
    location.create_folder()
    uri = re.sub(r"\As3[an]:", "s3:", location.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                # Readers skip hidden files, so a task that fails here never exposes a partial write.
                temp_path = f"{path}/.{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{path}/{name}")
            yield batch.select(["name"])

    name = landed_file_name().alias("name")
    deliveries.select(name, "body").mapInArrow(write_files, "name string").write.format(
        "noop"
    ).mode("append").save()
    return folder


def _delivered_file_metadata() -> Column:
    """Return a struct of a file's ``file_id``, ``file_name`` and ``received_at``.

    A file not named by :func:`land_files` is identified by a hash of its name, modification time and size, so a
    new delivery that reuses a name counts as a new file.
    """
    name, modified_at, size = (
        col(f"_metadata.file_{field}")
        for field in ("name", "modification_time", "size")
    )
    file_id, micros = (
        regexp_extract(name, _LANDED_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return struct(
        coalesce(file_id, xxhash64(name, modified_at, size)).alias("file_id"),
        percent_decode(name).alias("file_name"),
        coalesce(timestamp_micros(micros), modified_at).alias("received_at"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_id`` and ``file_name`` of each file in a folder without opening it."""
    files = spark.read.load(folder, "binaryFile", _FILE_SCHEMA).select(
        _delivered_file_metadata().alias("file")
    )
    return files.select("file.file_id", "file.file_name")


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder. A filter on ``file.file_id`` prunes files without opening them."""
    return read_file_lines(spark, folder, _delivered_file_metadata())


def parse_delivered_records(lines: DataFrame, encoding: str) -> DataFrame:
    """Parse lines with :func:`parse_csv_records`. ``is_header`` flags each file's first record and its repeats."""
    is_header = coalesce(col("fields") == col("header"), lit(False))
    return (
        parse_csv_records(lines, encoding)
        .select("file.*", "*", is_header.alias("is_header"))
        .drop("file")
    )


def drop_repeated_headers(records: DataFrame) -> DataFrame:
    """Drop repeated header rows and renumber each file's records, with the header as record 0."""
    counted_df = with_running_sum(
        records, ["file_id"], ["record_no"], col("is_header").cast("int"), "n_headers"
    )
    filtered_df = counted_df.where("record_no = 1 or not is_header")
    return filtered_df.withColumn(
        "record_no", col("record_no") - col("n_headers")
    ).drop("n_headers")


@dataclass(frozen=True)
class FileKind:
    """Ingestion settings for one kind of delivered file.

    Attributes:
        table: the input table that holds the file bodies, also used as the output subfolder name.
        row_schema: the schema of accepted rows.
        encoding: ``utf-8`` or ``latin-1``.
        interpret: a transform that adds the ``row_schema`` columns, a ``reason`` for records to
            quarantine, and a ``header_problem``.
    """

    table: str
    row_schema: StructType
    encoding: str
    interpret: Callable[[DataFrame], DataFrame]


def load_new_files(
    kind: FileKind, tables: Tables, output: str, folder: str | None = None
) -> DataFrame:
    """Incrementally load new files and return all rows accepted so far.

    If no ``folder`` is given, new bodies in the input table are first written to a landing folder. The
    ``rows`` and ``quarantine`` stores are written first and ``loaded_files`` last, so the next run
    completes an interrupted load.
    """
    spark = tables.spark
    output = f"{output}/{kind.table}"
    row_store = AppendStore(spark, f"{output}/rows", kind.row_schema)
    quarantine_store = AppendStore(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    loaded_files_store = AppendStore(
        spark, f"{output}/loaded_files", LOADED_FILES_SCHEMA
    )

    is_accepted = ~col("is_header") & col("reason").isNull()
    is_rejected = ~col("is_header") & col("reason").isNotNull()
    for files, lines in _iter_new_file_batches(
        tables, kind.table, folder, loaded_files_store.read(), f"{output}/landing"
    ):
        records = materialize(
            kind.interpret(parse_delivered_records(lines, kind.encoding))
            .withColumn("reason", coalesce("problem", "reason"))
            .drop("header", "header_record", "fields", "problem")
        )
        for store, condition in (
            (row_store, is_accepted),
            (quarantine_store, is_rejected),
        ):
            # Broadcast at most one id per file in this batch. A shuffle would send all of a file's records to one task.
            written_ids = (
                store.read()
                .select("file_id")
                .distinct()
                .join(files, "file_id", "left_semi")
            )
            store.append(
                records.where(condition).join(
                    broadcast(written_ids), "file_id", "left_anti"
                )
            )
        counts = records.groupBy("file_id", "header_problem").agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(is_rejected).alias("n_quarantined"),
        )
        error = when(col("n_accepted").isNull(), "empty_file").otherwise(
            col("header_problem")
        )
        loaded_files_store.append(
            files.join(counts, "file_id", "left")
            .withColumn("header_problem", error)
            .fillna(0)
        )
    return row_store.read()


def _iter_new_file_batches(
    tables: Tables,
    table: str,
    folder: str | None,
    loaded_files: DataFrame,
    landing_folder: str,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a pair of DataFrames for each batch of new files: their ids and names, and their lines."""
    if folder:
        new_files = materialize(
            list_files(tables.spark, folder).join(loaded_files, "file_id", "left_anti")
        )
    else:
        deliveries = tables.read(table).join(loaded_files, "file_id", "left_anti")
        new_files = materialize(deliveries.select("file_id", landed_file_name()))
    if not (n_batches := ceil(new_files.count() / _FILES_PER_LOAD)):
        return
    lines = read_delivered_lines(
        tables.spark,
        folder or land_files(deliveries, f"{landing_folder}/{uuid4().hex}"),
    )
    for batch_no in range(n_batches):
        batch_files = new_files.where(
            pmod(F.hash("file_id"), lit(n_batches)) == batch_no
        )
        if file_ids := ", ".join(
            f"{row.file_id}L" for row in batch_files.select("file_id").collect()
        ):
            yield batch_files, lines.where(f"file.file_id in ({file_ids})")
