"""Ingestion of catalogue CSV files exported by other crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, when
from pyspark.sql.types import StructField, StructType

from pricelens.schemas import CATALOGUE_SCHEMA, LONG
from pricelens.sources.deliveries import FileKind, load_new_files
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.tables import Inputs, Tables

EXPORTED_ROW_SCHEMA = StructType([StructField("file_id", LONG), *CATALOGUE_SCHEMA])


def _parse_by_position(records: DataFrame) -> DataFrame:
    columns = {
        name: get("fields", index) for index, name in enumerate(CATALOGUE_SCHEMA.names)
    }
    reject_reason = when(
        array_size("fields") != len(columns), "wrong_field_count"
    ).when(col("url").isNull(), "no_url")
    header_error = when(array_size("header") != len(columns), "wrong_field_count")
    return records.withColumns(columns).withColumns(
        {"reason": reject_reason, "header_problem": header_error}
    )


CATALOGUE_FILES = FileKind(
    "catalogue_files", EXPORTED_ROW_SCHEMA, "latin-1", _parse_by_position
)


def catalogue_file_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Load Latin-1 catalogue files, mapping the four columns by position and ignoring header names.

    Reads from the ``files`` folder if given, otherwise from the file bodies in ``catalogue_files``. The result
    is written under ``catalogue_files``, with invalid records in its ``quarantine``. Each file is loaded only once.
    """
    return load_new_files(
        CATALOGUE_FILES,
        Tables(spark, inputs),
        resolve_output_folder(spark, output),
        files,
    )
