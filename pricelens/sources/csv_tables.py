"""Input tables stored as CSV files with a header row, as exported by spreadsheets and other crawlers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from pricelens.operators.errors import build_error_records
from pricelens.operators.joins import skew_join
from pricelens.schemas import TEXT, require_columns
from pricelens.sources.csv_records import (
    parse_records_without_headers,
    record_error,
    read_file_lines,
)
from pricelens.sources.files import FileSystemPath, input_files
from pricelens.sources.scratch import materialize
from pricelens.sources.sinks import CSV_MARKER_FILE, write_csv

# Maps common alternative headers to their canonical column names.
COLUMN_ALIASES = {
    "product_category": "sub_category",
    "cost": "unit_cost",
    "price": "list_price",
}
# Error reason prefix for a cell that cannot be cast losslessly to its column's type.
UNREADABLE_CELL_PREFIX = "unreadable_"


@dataclass(frozen=True)
class SourceTable:
    """An input table with its original headers and cells, for jobs that write it back with extra columns.

    Attributes:
        rows: the schema columns, followed by any other columns that ``given`` refers to.
        given: pairs of an original header and the column of ``rows`` that holds its raw cells.
        errors: malformed records, and cells that cannot be cast to their declared type.
    """

    rows: DataFrame
    given: list[tuple[str, str]]
    errors: DataFrame

    def hand_back(self, result_df: DataFrame, path: str) -> DataFrame:
        """Write the original and added columns as CSV, and return the result without the raw cell columns."""
        added_cols = [
            name for name in result_df.columns if name not in self.rows.columns
        ]
        original_cols = [
            col(column).alias(header)
            for header, column in self.given
            if header not in added_cols
        ]
        write_csv(result_df.select(*original_cols, *added_cols), path)
        return self.without_cells(result_df)

    def without_cells(self, result_df: DataFrame) -> DataFrame:
        """Drop the raw cell columns, keeping only the schema columns and any added ones."""
        return result_df.drop(
            *(column for _, column in self.given if column.startswith("_"))
        )


def is_csv(path: str) -> bool:
    """Return whether the file or folder path has a ``.csv`` extension."""
    return path.rstrip("/").lower().endswith(".csv")


def is_pricelens_csv(spark: SparkSession, path: str) -> bool:
    """Return whether this library wrote the folder, which implies UTF-8 with LF line endings."""
    return FileSystemPath(spark, f"{path}/{CSV_MARKER_FILE}").exists()


def column_names(header: Sequence[str]) -> list[str]:
    """Normalize CSV headers to snake_case column names and resolve aliases."""
    names = [re.sub(r"[\W_]+", "_", raw_name.lower()).strip("_") for raw_name in header]
    return [COLUMN_ALIASES.get(name, name) for name in names]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str,
    required: Sequence[str],
    imposed: bool = False,
) -> SourceTable:
    """Read CSV files whose quoted fields may contain doubled quotes and line breaks.

    Each schema column maps to the first matching header, ignoring case. Missing columns are null unless
    ``required``. With ``imposed``, headers map to the text columns by position, provided that the counts match
    and no known header is out of place. If ``line_no`` is missing, it is generated from file name and position.
    """
    header, records = read_records(spark, path, encoding)
    names = column_names(header)
    text_cols = [field.name for field in schema if field.dataType == TEXT]
    has_order_conflict = any(
        name in schema.names and name != expected
        for name, expected in zip(names, text_cols)
    )
    if imposed and len(names) == len(text_cols) and not has_order_conflict:
        names = text_cols
    require_columns(names, required, path)

    typed_cols, cast_errors = [], []
    for field in schema:
        default = col("record_no") if field.name == "line_no" else lit(None)
        cell = get("cells", names.index(field.name)) if field.name in names else default
        value = cell.try_cast(field.dataType)
        if field.dataType != TEXT and field.name in names:
            is_lossless = coalesce(
                value == cell.try_cast("decimal(38, 18)"), lit(False)
            )
            cast_errors.append(
                when(
                    (trim(cell) != "") & ~is_lossless,
                    UNREADABLE_CELL_PREFIX + field.name,
                )
            )
            value = when(is_lossless, value)
        typed_cols.append(value.alias(field.name))

    valid_df = records.where("reason is null")
    malformed_df = records.where("reason is not null")
    raw_cells = {f"_cell{index}": get("cells", index) for index in range(len(header))}
    errors = build_error_records(
        malformed_df, "input", concat_ws(": ", "record_no", "record"), col("reason")
    )
    return SourceTable(
        valid_df.select(
            *typed_cols, *(cell.alias(name) for name, cell in raw_cells.items())
        ),
        [("line_no", "line_no")] * ("line_no" not in names)
        + list(zip(header, raw_cells)),
        (
            errors.union(
                build_error_records(valid_df, "input", "record_no", *cast_errors)
            )
            if cast_errors
            else errors
        ),
    )


def read_records(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> tuple[list[str], DataFrame]:
    """Return the header shared by all files and the data records, numbered from 1 by file name and position.

    Each record has a ``record_no``, its raw text as ``record``, its ``cells``, and a ``reason`` if it is malformed.
    """
    lines = read_file_lines(spark, path)
    records = parse_records_without_headers(lines, encoding).withColumn(
        "record_no", col("record_no") - 1
    )
    header_fields = transform("fields", lambda field: coalesce(field, lit("")))
    headers = (
        records.where("record_no = 0")
        .select(header_fields, "problem")
        .distinct()
        .take(2)
    )
    header, header_error = headers[0] if headers else ([], None)
    if len(headers) > 1:
        raise ValueError(f"the files of {path} have different headers")
    if header_error:
        raise ValueError(f"the header of {path} cannot be read: {header_error}")
    records = records.where("record_no > 0")
    if len(input_files(lines)) > 1:
        record_counts = records.groupBy("file").agg(F.max("record_no").alias("size"))
        size = col("size")
        offsets = record_counts.select(
            "file", (F.sum(size).over(Window.orderBy("file")) - size).alias("offset")
        )
        records = skew_join(records, offsets, ["file"]).withColumn(
            "record_no", col("offset") + col("record_no")
        )
        records = materialize(records.drop("file", "offset"))
    reason = record_error(len(header)).alias("reason")
    return header, records.select(
        "record_no", "record", col("fields").alias("cells"), reason
    )
