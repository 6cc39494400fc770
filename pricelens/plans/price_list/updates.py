"""Load and merge price updates that suppliers deliver as CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pricelens.operators.picking import get_last_per_key
from pricelens.plans.current_rows import with_line_numbers
from pricelens.schemas import MONEY, LONG, PRICE_LINE_SCHEMA, TIMESTAMP, schema
from pricelens.sources.deliveries import FileKind, load_new_files
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

# Maps each column name to its CSV header in a price file.
HEADERS = {
    "brand": "BRAND",
    "oemsku": "OEMSKU",
    "description": "DESCRIPTION",
    "unit_cost": "COST",
    "list_price": "PRICE",
}
PLAIN_PRICE_PATTERN = r"\A[0-9]{1,8}(?:\.[0-9]{1,2})?\z"

UPDATE_SCHEMA = StructType(
    [*schema(file_id=LONG, received_at=TIMESTAMP, record_no=LONG), *PRICE_LINE_SCHEMA]
)
KEY_COLUMNS = ["brand", "oemsku"]
VALUE_COLUMNS = ["description", "unit_cost", "list_price"]


def _parse_by_header(records: DataFrame) -> DataFrame:
    def parse_field(name: str) -> Column:
        text = get("fields", array_position("header", HEADERS[name]).cast("int") - 1)
        return (
            regexp_extract(text, PLAIN_PRICE_PATTERN, 0).try_cast(MONEY)
            if PRICE_LINE_SCHEMA[name].dataType == MONEY
            else text
        )

    missing_headers = array_except(lit(list(HEADERS.values())), "header")
    reason = (
        when(array_contains(missing_headers, HEADERS["oemsku"]), "no_sku_column")
        .when(array_size("fields") != array_size("header"), "wrong_field_count")
        .when(col("oemsku").isNull(), "no_sku")
    )
    header_problem = when(
        array_size(missing_headers) > 0,
        concat(lit("lacks "), array_join(missing_headers, ", ")),
    )
    parsed_cols = {name: parse_field(name) for name in HEADERS}
    return records.withColumns(parsed_cols).withColumns(
        {"reason": reason, "header_problem": header_problem}
    )


PRICE_FILES = FileKind("price_files", UPDATE_SCHEMA, "utf-8", _parse_by_header)


def price_file_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load UTF-8 price files, mapping columns by header. SKUs stay strings and only plain numbers parse as prices.

    Reads from the ``files`` folder if given, otherwise from the file bodies in ``price_files``. The result is
    stored under ``price_files``, with invalid records in its ``quarantine``. Each file is loaded only once.
    """
    return load_new_files(
        PRICE_FILES, Tables(spark, inputs), resolve_output_folder(spark, output), files
    ).drop("record_no")


def load_valid_updates(tables: Tables, output: str, files: str | None) -> DataFrame:
    """Return all updates delivered so far that have a key and a price.

    Rejected updates and price-list rows with a null key are written to ``unmerged_rows``.
    """
    missing_key_reason = when(col("brand").isNull() | col("oemsku").isNull(), "no_key")
    updates = load_new_files(PRICE_FILES, tables, output, files)
    updates = updates.withColumn(
        "reason", missing_key_reason.when(col("list_price").isNull(), "no_price")
    )
    checked_rows = (
        tables.read("price_list")
        .withColumn("reason", missing_key_reason)
        .unionByName(updates, allowMissingColumns=True)
    )
    write_table(checked_rows.dropna(subset=["reason"]), f"{output}/unmerged_rows")
    return updates.where("reason is null").drop("reason")


def _deduplicate_lines(price_list: DataFrame) -> DataFrame:
    return get_last_per_key(
        price_list.dropna(subset=KEY_COLUMNS), KEY_COLUMNS, "line_no"
    )


def apply_latest_updates(price_list: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the last price-list row per key and upsert the non-null fields of each key's latest update.

    ``file_id`` identifies the source of the update. Earlier updates are ignored, so file load order does not matter.
    """
    base_rows = _deduplicate_lines(price_list).select(
        *KEY_COLUMNS, struct(*VALUE_COLUMNS).alias("listed")
    )
    return base_rows.join(
        get_last_per_key(updates, KEY_COLUMNS, "received_at", "file_id", "record_no"),
        KEY_COLUMNS,
        "full",
    ).select(
        *KEY_COLUMNS,
        *(coalesce(name, f"listed.{name}").alias(name) for name in VALUE_COLUMNS),
        "file_id",
    )


def price_list_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert delivered price files into the price list by brand and SKU, using the latest update per key.

    ``merged_price_list`` is initialized from ``price_list`` and replaced atomically; ``action`` records how each row
    changed since the previous snapshot. Rows without a key and updates without a price go to ``unmerged_rows``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    price_list = tables.read("price_list")
    updates = load_valid_updates(tables, output, files)
    target = SnapshotStore(spark, f"{output}/merged_price_list", PRICE_LINE_SCHEMA)
    if not target.exists():
        target.publish(_deduplicate_lines(price_list))

    previous_snapshot = target.read().select(
        *KEY_COLUMNS, struct(*VALUE_COLUMNS).alias("before")
    )
    has_changed = struct(*VALUE_COLUMNS) != col("before")
    action = (
        when(col("before").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    joined = apply_latest_updates(price_list, updates).join(
        previous_snapshot, KEY_COLUMNS, "left"
    )
    merged = materialize(joined.withColumn("action", action).drop("before"))
    target.publish(with_line_numbers(merged.select(PRICE_LINE_SCHEMA.names)))
    return merged
