"""Product store maintenance: refresh, compaction, validation and spot checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    left,
    lit,
    ltrim,
    max_by,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from pricelens.functions.text import amount, is_available, is_filled
from pricelens.functions.urls import product_number
from pricelens.operators.sampling import sample_rows
from pricelens.plans.current_rows import (
    get_first_listings,
    get_latest_product_records,
    with_line_numbers,
)
from pricelens.schemas import LONG, PRODUCT_SCHEMA, PRODUCT_FIELDS, TABLE_SCHEMAS
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

COMPACTED_SCHEMA = StructType(
    [*TABLE_SCHEMAS["product_rows"], StructField("n_versions", LONG)]
)

# Maps each numeric price column to the raw text column it is parsed from.
PRICE_COLUMNS = {"msrp": "msrp_price", "retail": "our_price", "dealer": "your_price"}


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten store's row counts do not reconcile with the original."""


def has_product_field() -> Column:
    """Check whether a page has at least one non-null product field."""
    return coalesce(*PRODUCT_FIELDS).isNotNull()


def parse_prices() -> dict[str, Column]:
    """Return expressions that parse the MSRP, retail and dealer prices as numbers, keyed by output column."""
    return {name: amount(raw_column) for name, raw_column in PRICE_COLUMNS.items()}


def merge_fresh_pages(
    stored_products: DataFrame, listings: DataFrame, pages: DataFrame
) -> DataFrame:
    """Upsert product fields from fresh pages into the stored products, adding the ``action`` for each URL.

    A listed URL that is not stored is inserted if it has a fresh page. Nothing is deleted.
    """
    new_listings = listings.join(stored_products, "url", "left_anti").withColumn(
        "product_number", product_number("url")
    )
    all_products = stored_products.withColumn("is_stored", lit(True)).unionByName(
        new_listings, allowMissingColumns=True
    )
    updates = pages.where(has_product_field()).select(
        "url", struct(*PRODUCT_FIELDS).alias("fresh")
    )
    is_stored = col("is_stored").isNotNull()
    has_fresh_page = col("fresh").isNotNull()
    has_changed = col("fresh") != struct(*PRODUCT_FIELDS)
    return (
        all_products.join(updates, "url", "left")
        .where(is_stored | has_fresh_page)
        .withColumn(
            "action",
            when(~is_stored, "inserted")
            .when(has_changed, "updated")
            .otherwise("unchanged"),
        )
        .withColumns(
            {
                name: when(has_fresh_page, col("fresh")[name]).otherwise(col(name))
                for name in PRODUCT_FIELDS
            }
        )
        .select(*PRODUCT_SCHEMA.names, "action")
    )


def product_store_refresh(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge the prices and stock status from current pages into the product store.

    The ``current_products`` store is initialised from ``product_rows`` and replaced
    atomically. A failed fetch never overwrites a record with nulls. Also writes ``refresh_counts``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    store = SnapshotStore(spark, f"{output}/current_products", PRODUCT_SCHEMA)
    if not store.exists():
        store.publish(get_latest_product_records(tables.read_or_empty("product_rows")))
    listings = get_first_listings(tables.read("catalogue_rows"))
    pages = tables.shop_log().current_pages(*PRODUCT_FIELDS)
    merged = materialize(merge_fresh_pages(store.read(), listings, pages))
    store.publish(with_line_numbers(merged.drop("action")))
    action_counts = [
        count_if(col("action") == action).alias(f"n_{action}")
        for action in ("inserted", "updated", "unchanged")
    ]
    write_table(merged.agg(*action_counts), f"{output}/refresh_counts")
    return merged


def _category_partition_value() -> Column:
    """Build a short, path-safe partition value per category. The files keep the original name, even if null or empty."""
    slug = left(regexp_replace("category_name", "[^A-Za-z0-9]+", "-"), lit(40))
    checksum = F.hex(crc32(col("category_name").cast("binary")))
    return coalesce(concat(slug, lit("_"), checksum), lit("none"))


def product_store_compaction(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compact the append-only product store to the latest row per URL, partitioned by category.

    Rows without a URL are quarantined in ``rows_without_url``. The new version of ``compacted_products`` replaces
    the old one only if the two tables account for every input row.
    """
    products = Tables(spark, inputs).read("product_rows")
    output = resolve_output_folder(spark, output)
    quarantined = write_table(
        products.where("url is null"), f"{output}/rows_without_url"
    )
    latest_records = (
        products.dropna(subset=["url"])
        .groupBy("url")
        .agg(
            max_by(struct(*products.columns), "line_no").alias("record"),
            count("*").alias("n_versions"),
        )
        .select("record.*", "n_versions")
    )

    def validate_row_counts(snapshot: DataFrame) -> None:
        n_expected = products.count()
        n_actual = (
            snapshot.agg(F.sum("n_versions")).first()[0] or 0
        ) + quarantined.count()
        if n_actual != n_expected:
            raise RowCountMismatchError(
                f"the compacted store accounts for {n_actual} of {n_expected} rows"
            )

    store = SnapshotStore(spark, f"{output}/compacted_products", COMPACTED_SCHEMA)
    return store.publish(
        latest_records.withColumn("category", _category_partition_value()),
        ["category"],
        validate_row_counts,
    )


def product_record_validation(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse the stored price strings and label each row with the first validation rule it fails, if any.

    Valid rows are written to ``valid_products`` with numeric prices, and invalid rows to ``faulty_products`` unchanged.
    """
    products = Tables(spark, inputs).read("product_rows")
    output = resolve_output_folder(spark, output)
    retail = col("retail")
    failure_reason = (
        when(~is_filled("url"), "no_url")
        .when(~is_filled("product_number"), "no_number")
        .when(retail.isNull() | (retail == 0), "no_price")
        .when(retail > col("msrp"), "above_msrp")
        .when(retail < col("dealer"), "below_dealer")
    )
    parsed = products.withColumns(
        {**parse_prices(), "available": is_available("stock_status")}
    )
    validated = materialize(parsed.withColumn("problem", failure_reason))
    write_table(
        validated.where("problem is null").drop(*PRODUCT_FIELDS, "problem"),
        f"{output}/valid_products",
    )
    write_table(
        validated.where("problem is not null").select(*products.columns, "problem"),
        f"{output}/faulty_products",
    )
    return validated.select("line_no", "url", *PRICE_COLUMNS, "available", "problem")


def product_number_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find stored product numbers that differ from the number in their URL.

    ``damage`` is ``numeric`` where a spreadsheet dropped leading zeros or appended ``.0``.
    """
    products = Tables(spark, inputs).read("product_rows").dropna(subset=["url"])
    stored_number = col("product_number")
    url_number = col("url_number")
    is_numerically_equal = regexp_replace(stored_number, r"\A0+|\.0\z", "") == ltrim(
        url_number, lit("0")
    )
    mismatch_type = when(~is_filled(stored_number), "missing").when(
        url_number.rlike(r"\A[0-9]+\z") & is_numerically_equal, "numeric"
    )
    return (
        products.select(
            "line_no", "url", stored_number, product_number("url").alias("url_number")
        )
        .where(~stored_number.eqNullSafe(url_number))
        .withColumn("damage", mismatch_type.otherwise("other"))
    )


def product_number_sample(
    spark: SparkSession, inputs: Inputs, *, sample_size: int = 500, seed: int = 1
) -> DataFrame:
    """Randomly sample stored products for a spot check. The sample is deterministic for the same rows and seed."""
    products = (
        Tables(spark, inputs)
        .read("product_rows")
        .select("line_no", "product_number", "url")
    )
    return sample_rows(products, "line_no", sample_size, seed)
