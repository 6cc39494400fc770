"""Writers that overwrite existing output and create any missing parent folders."""

import posixpath
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    translate,
    when,
)

from pricelens.schemas import CATEGORY_COLUMNS
from pricelens.sources.csv_records import escape_csv_field
from pricelens.sources.files import FileSystemPath

# An empty marker file that declares the encoding of a CSV folder. Readers ignore it.
CSV_MARKER_FILE = "_UTF-8"


def create_partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Return a writer partitioned by the given columns.

    Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    """
    return (
        df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
        if partition_cols
        else df.write
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    mode = "dynamic" if keep_other_partitions else "static"
    create_partitioned_writer(df, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", mode
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Quotes are doubled, whitespace is kept, and nulls become empty fields."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    FileSystemPath(df.sparkSession, f"{path}/{CSV_MARKER_FILE}").write_text("")


def write_csv_file(header: Sequence[str], records: DataFrame, path: str) -> None:
    """Write a header and the text of each ``record``, ordered by ``record_no``, as a single UTF-8 file.

    Tasks write part files in parallel, and no single node handles all the data: HDFS concatenates the parts natively,
    and on a mounted file system tasks copy them to their byte offsets. The merged file then replaces any existing one.
    On storage that supports neither, ``path`` is a folder of part files that each have a header and sort in record order.
    """
    spark = records.sparkSession
    target = FileSystemPath(records.sparkSession, path)
    header_line = concat_ws(",", *(escape_csv_field(lit(field)) for field in header))
    header_df = spark.range(1, numPartitions=1).select(header_line.alias("record"))
    sorted_df = records.unionByName(header_df, allowMissingColumns=True).orderBy(
        asc_nulls_first("record_no")
    )
    if not (target.mounted_path() or target.can_concatenate()):
        needs_header = col("is_first") & isnotnull("record_no")
        lines = sorted_df.withColumn("is_first", is_first_in_task())
        lines.select(
            concat_ws("\n", when(needs_header, header_line), "record")
        ).write.mode("overwrite").text(path)
        return
    folder = posixpath.join(posixpath.dirname(path), f"_parts-{uuid4().hex}")
    remove_parts = FileSystemPath(spark, folder).create_temporary_folder()
    sorted_df.select("record").write.mode("append").text(folder, compression="none")
    part_names = sorted(
        FileSystemPath(spark, folder).names("part-*"),
        key=lambda name: int(name.split("-")[1]),
    )
    _concatenate_files(spark, folder, part_names).move_over(path)
    remove_parts()


def is_first_in_task() -> Column:
    """Return whether a row is the first in its partition.

    The lower 33 bits of ``monotonically_increasing_id`` hold the row number within the partition.
    """
    return monotonically_increasing_id() % (1 << 33) == 0


def _concatenate_files(
    spark: SparkSession, folder: str, names: list[str]
) -> FileSystemPath:
    """Concatenate the named files, in order, into one file in the same folder and return its path."""
    first_part = FileSystemPath(spark, f"{folder}/{names[0]}")
    local_dir = FileSystemPath(spark, folder).mounted_path()
    if len(names) == 1:
        return first_part
    if not local_dir:
        first_part.concatenate([f"{folder}/{name}" for name in names[1:]])
        return first_part
    offsets = [
        0,
        *accumulate(FileSystemPath(spark, f"{folder}/{name}").size() for name in names),
    ]

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_no in batch["id"].to_pylist():
                with open(f"{local_dir}/{names[part_no]}", "rb") as part, open(
                    f"{local_dir}/whole", "r+b"
                ) as merged:
                    merged.seek(offsets[part_no])
                    shutil.copyfileobj(part, merged)
            yield batch

    with open(f"{local_dir}/whole", "xb") as merged:
        merged.truncate(offsets[-1])
    spark.range(len(names)).mapInArrow(copy_parts, "id long").write.format("noop").mode(
        "append"
    ).save()
    return FileSystemPath(spark, f"{folder}/whole")


def write_count_report(counts: DataFrame, path: str) -> None:
    """Write counts per category as a single text file: the total first, then the categories sorted by name."""
    names = [translate(name, "\t\r\n", "   ") for name in CATEGORY_COLUMNS]
    total = format_string("Total Rows: %d", "n_rows")
    line = when(col("category_name").isNull(), total).otherwise(
        format_string("%s\t%s\t%d", *names, "n_rows")
    )
    counts.coalesce(1).sortWithinPartitions(*CATEGORY_COLUMNS).select(line).write.mode(
        "overwrite"
    ).text(path)
