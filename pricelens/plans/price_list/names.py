"""Generate display names for the price list and report duplicate names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from pricelens.functions.text import words
from pricelens.operators.counting import find_duplicate_keys, with_group_size
from pricelens.operators.errors import build_error_records, write_errors
from pricelens.operators.similarity import find_similar_pairs
from pricelens.plans.price_list.updates import HEADERS
from pricelens.sources.csv_records import escape_csv_field, record_error
from pricelens.sources.deliveries import (
    QUARANTINE_SCHEMA,
    read_delivered_lines,
    parse_delivered_records,
    land_files,
    landed_file_name,
    list_files,
    drop_repeated_headers,
)
from pricelens.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from pricelens.sources.sinks import is_first_in_task, write_table
from pricelens.sources.tables import Inputs, Tables

# Separator between a duplicate description and the SKU that disambiguates it.
NAME_SEPARATOR = " - "
NAME_HEADER = "Modified Product Name"
# Prefix added to the input file name to form the output file name.
UPDATED_PREFIX = "Updated_"
# Output is split only at multiples of this record count, so small price lists stay in a single file.
_RECORDS_PER_RANGE = 10_000


def _display_name() -> Column:
    name_with_sku = concat("description", lit(NAME_SEPARATOR), "oemsku")
    return when(col("n_before") > 1, name_with_sku).otherwise(col("description"))


def with_unique_names(price_list: DataFrame) -> DataFrame:
    """Add ``n_before`` (the row count per description) and ``modified_name``.

    Duplicate descriptions get the SKU appended; the resulting name is null if either part is null.
    """
    return with_group_size(price_list, "description", "n_before").withColumn(
        "modified_name", _display_name()
    )


def unique_product_names(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Assign a display name to each price-list row, appending the SKU to duplicate descriptions.

    Writes ``named_price_list.csv`` with all input columns unchanged. Rows left without a name and
    CSV parse errors are written to ``errors``.
    """
    sheet = Tables(spark, inputs).sheet(
        "price_list", required=["oemsku", "description"]
    )
    named_rows = materialize(with_unique_names(sheet.rows).drop("n_before"))
    output = resolve_output_folder(spark, output)
    reason = when(col("description").isNull(), "no_description").otherwise(
        "shared_description_without_sku"
    )
    naming_errors = build_error_records(
        named_rows.where("modified_name is null"), "naming", "line_no", reason
    )
    write_errors(f"{output}/errors", naming_errors, sheet.errors)
    return sheet.hand_back(named_rows, f"{output}/named_price_list.csv")


def price_file_naming(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Add display names to each price file independently, leaving all other columns unchanged.

    Reads from the ``files`` folder if given, otherwise from the file bodies in ``price_files``. Only the DESCRIPTION
    and OEMSKU columns are required. Overwrites ``naming_quarantine`` and ``named_files``, where each price list is
    written to the partition ``file=Updated_<file name>``. Large lists may be split into several CSV part files, each
    with a header, whose names sort in record order.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    price_files = None if files else tables.read("price_files")
    lines = read_delivered_lines(
        spark, files or land_files(price_files, create_scratch_folder(spark))
    )

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", HEADERS[name]).cast("int") - 1)

    has_required_columns = array_contains(
        "header", HEADERS["description"]
    ) & array_contains("header", HEADERS["oemsku"])
    is_header = col("is_header")
    parsed_records = materialize(
        drop_repeated_headers(parse_delivered_records(lines, "utf-8"))
        .where(has_required_columns)
        .withColumns(
            {name: get_field(name) for name in ("description", "oemsku")}
            | {"reason": record_error()}
        )
        .withColumn("is_whole", is_header | isnull("reason"))
    )
    group_key = struct("file_id", is_header, "is_whole", "description")
    records = materialize(
        with_group_size(
            parsed_records.withColumn("namesakes", group_key), "namesakes", "n_before"
        )
        .withColumn(
            "modified_name", when(is_header, NAME_HEADER).otherwise(_display_name())
        )
        .drop("namesakes", "n_before", "description", "oemsku")
    )
    _write_named_files(records.where("is_whole"), f"{output}/named_files")

    file_names = (
        list_files(spark, files)
        if files
        else price_files.select("file_id", landed_file_name())
    )
    invalid_files = file_names.join(
        records.where("record_no = 0"), "file_id", "left_anti"
    )
    invalid_records = records.dropna(subset=["reason"]).select(QUARANTINE_SCHEMA.names)
    quarantine = invalid_records.unionByName(
        invalid_files.withColumn("reason", lit("missing_column")),
        allowMissingColumns=True,
    )
    write_table(quarantine, f"{output}/naming_quarantine")

    header, cells = (
        transform(name, lambda text: coalesce(text, lit("")))
        for name in ("header", "fields")
    )
    named_records = records.where("is_whole and record_no > 0")
    return named_records.select(
        "file_id",
        "record_no",
        header.alias("header"),
        cells.alias("cells"),
        "modified_name",
    )


def _write_named_files(records: DataFrame, path: str) -> None:
    """Write range-partitioned records, repeating the header when a partition starts partway through a file."""
    line = concat_ws(",", "record", escape_csv_field(col("modified_name")))
    partitioned_records = (
        records.select(
            "file_id", "file_name", "record_no", "header_record", line.alias("line")
        )
        .repartitionByRange(
            "file_name", "file_id", floor(col("record_no") / _RECORDS_PER_RANGE)
        )
        .withColumn("file", concat(lit(UPDATED_PREFIX), "file_name"))
        .sortWithinPartitions("file", "file_id", "record_no")
        .withColumn("is_first", is_first_in_task())
    )
    header = when(
        col("is_first") & (col("record_no") > 0),
        concat_ws(",", "header_record", lit(NAME_HEADER)),
    )
    lines = partitioned_records.select(
        "file", "file_id", concat_ws("\n", header, "line")
    )
    lines.write.partitionBy("file", "file_id").mode("overwrite").text(path)


def duplicate_name_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count duplicate names in the price list, before and after renaming."""
    named_rows = with_unique_names(
        Tables(spark, inputs)
        .read("price_list")
        .select("line_no", "oemsku", "description")
    )
    names = named_rows.selectExpr(
        "stack(2, 'before', description, 'after', modified_name) as (stage, name)"
    )
    return find_duplicate_keys(names.dropna(), ["stage", "name"])


def duplicate_name_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the price-list rows with a duplicate description, or a duplicate name after renaming."""
    price_list = (
        Tables(spark, inputs)
        .read("price_list")
        .select("line_no", "oemsku", "description")
    )
    rows_with_counts = with_group_size(
        materialize(with_unique_names(price_list)), "modified_name", "n_after"
    )
    return rows_with_counts.where("n_before > 1 or n_after > 1").select(
        *price_list.columns, "modified_name", "n_before", "n_after"
    )


def near_duplicate_descriptions(
    spark: SparkSession, inputs: Inputs, *, min_similarity: float = 0.7
) -> DataFrame:
    """Find all pairs of distinct descriptions that are near-duplicates.

    Each description is identified by its lowest line number. Pairs are scored by Jaccard similarity of their words.
    """
    price_list = Tables(spark, inputs).read("price_list")
    descriptions = price_list.groupBy("description").agg(F.min("line_no").alias("id"))
    tokenized_descriptions = descriptions.select(
        "id", words("description").alias("words")
    )
    return find_similar_pairs(tokenized_descriptions, min_similarity).toDF(
        "line_a", "line_b", "similarity"
    )
