"""Generate unique display names for shops that use the name as the product key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    transform,
    when,
)

from pricelens.operators.counting import with_group_size
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.naming import number_duplicate_names, qualify_duplicate_names
from pricelens.plans.price_list.names import NAME_HEADER, NAME_SEPARATOR, UPDATED_PREFIX
from pricelens.plans.price_list.updates import HEADERS
from pricelens.schemas import PRICE_LINE_SCHEMA, require_columns
from pricelens.sources.csv_records import escape_csv_field, split_raw_fields
from pricelens.sources.csv_tables import column_names, is_csv, read_records
from pricelens.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from pricelens.sources.sinks import write_csv_file, write_table
from pricelens.sources.tables import Inputs, Tables


def distinct_product_names(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Assign a unique display name to each price-list row, appending as few suffixes as possible.

    Duplicate names are qualified with the SKU, then the brand, each only where it disambiguates them. Remaining
    duplicates are numbered in row order. Writes ``distinctly_named_price_list.csv`` with all input columns unchanged.
    Rows without a description get no name and are written to ``errors``, along with any parse errors.
    """
    sheet = Tables(spark, inputs).sheet(
        "price_list", required=["oemsku", "description"]
    )
    price_list = sheet.rows.withColumnRenamed("description", "name")
    output = resolve_output_folder(spark, output)
    names = qualify_duplicate_names(
        price_list.select("line_no", "name", "oemsku", "brand"),
        ["oemsku", "brand"],
        NAME_SEPARATOR,
    )
    named_rows = materialize(
        sheet.rows.join(
            number_duplicate_names(names, "line_no").toDF("line_no", "modified_name"),
            "line_no",
        )
    )
    naming_errors = build_error_records(
        named_rows.where("modified_name is null"),
        "naming",
        "line_no",
        lit("no_description"),
    )
    write_errors(f"{output}/errors", naming_errors, sheet.errors)
    return sheet.hand_back(named_rows, f"{output}/distinctly_named_price_list.csv")


def price_file_distinct_names(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Add unique display names to a price file of any size and write it as ``Updated_<file name>``.

    ``file`` is a CSV with DESCRIPTION and OEMSKU columns, in UTF-8 unless overridden by ``price_list.encoding``.
    It defaults to the ``price_list`` input in CSV form. Records are written unchanged and in order, in UTF-8, with
    the name column appended, or overwritten if it already exists. Duplicate descriptions get the SKU appended, and
    remaining duplicates get " (2)", " (3)" and so on. Malformed records are written to ``naming_quarantine``.
    Returns the records read back from the output file.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    file, encoding = (
        (file, tables.encoding("price_list")) if file else _ensure_csv_file(tables)
    )
    file_name = file.rstrip("/").rpartition("/")[2]
    header, records = read_records(spark, file, encoding)
    columns = column_names(header)
    require_columns(columns, ["description", "oemsku"], file)
    invalid_records = records.dropna(subset=["reason"])
    invalid_records = invalid_records.select(
        lit(file_name).alias("file_name"), "record_no", "record", "reason"
    )
    write_table(invalid_records, f"{output}/naming_quarantine")

    source_cols = (
        _cell(columns.index(name)).alias(name) for name in ("description", "oemsku")
    )
    valid_records = records.where("reason is null")
    rows_with_counts = with_group_size(
        valid_records.select("record_no", *source_cols), "description", "n_bearers"
    )
    name_with_sku = when(
        col("n_bearers") > 1, concat("description", lit(NAME_SEPARATOR), "oemsku")
    )
    names = materialize(
        rows_with_counts.select(
            "record_no", coalesce(name_with_sku, "description").alias("name")
        )
    )
    named_records = valid_records.join(
        number_duplicate_names(names, "record_no"), "record_no"
    )
    output_path, (header, record) = (
        f"{output}/{UPDATED_PREFIX}{file_name}",
        _add_name_field(header),
    )
    write_csv_file(
        header, named_records.select("record_no", record.alias("record")), output_path
    )

    value_cols = {
        name: _cell(columns.index(name))
        for name in PRICE_LINE_SCHEMA.names
        if name in columns
    }
    return read_records(spark, output_path)[1].select(
        "record_no",
        *(
            value_cols.get(field.name, lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in PRICE_LINE_SCHEMA
        ),
        _cell(header.index(NAME_HEADER)).alias("modified_name"),
    )


def _add_name_field(header: list[str]) -> tuple[list[str], Column]:
    """Return the output header and a record expression that appends ``name`` or replaces the existing name field."""
    escaped_name = escape_csv_field(col("name"))
    if NAME_HEADER not in header:
        return [*header, NAME_HEADER], concat_ws(",", "record", escaped_name)
    name_index = header.index(NAME_HEADER)
    fields = transform(
        split_raw_fields(col("record")),
        lambda field, i: when(i == name_index, escaped_name).otherwise(field),
    )
    return header, array_join(fields, ",")


def _cell(index: int) -> Column:
    return nullif(get("cells", index), lit(""))


def _ensure_csv_file(tables: Tables) -> tuple[str, str]:
    """Return the price list's CSV path and encoding, exporting non-CSV sources to a scratch folder first."""
    source = tables.source("price_list")
    if isinstance(source, str) and is_csv(source):
        return source, tables.encoding("price_list")
    path = f"{create_scratch_folder(tables.spark)}/price_list.csv"
    record = concat_ws(
        ",", *(escape_csv_field(col(name).cast("string")) for name in HEADERS)
    )
    records = tables.read("price_list").select(
        col("line_no").alias("record_no"), record.alias("record")
    )
    write_csv_file(list(HEADERS.values()), records, path)
    return path, "utf-8"
