"""Input table schemas. Identifiers are always strings, to preserve leading zeros."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return schema(**dict.fromkeys(names, TEXT))


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that a job requires."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast if a required column is missing, ignoring the case of the available column names."""
    if missing := sorted(set(required) - {name.lower() for name in available}):
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )


# Fetches are ordered by timestamp, with the fetch ID as the tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")

CATEGORY_COLUMNS = ("category_name", "sub_category")
LISTING_COLUMNS = (*CATEGORY_COLUMNS, "product_name")
PRODUCT_FIELDS = ("msrp_price", "our_price", "your_price", "stock_status")

CATALOGUE_SCHEMA = text_schema(*LISTING_COLUMNS, "url")
PRODUCT_SCHEMA = text_schema(*LISTING_COLUMNS, "product_number", *PRODUCT_FIELDS, "url")
LOOKUP_SCHEMA = text_schema("product_number", "new_price", "url")
PRICE_LINE_SCHEMA = schema(
    brand=TEXT, oemsku=TEXT, description=TEXT, unit_cost=MONEY, list_price=MONEY
)


def _numbered(base_schema: StructType) -> StructType:
    """Prepend the ``line_no`` column, which is unique and increases in insertion order."""
    return StructType([StructField("line_no", LONG), *base_schema])


TABLE_SCHEMAS = {
    "shop_pages": schema(
        fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, status=IntegerType(), html=TEXT
    ),
    "rival_pages": schema(
        fetch_id=LONG,
        site=TEXT,
        url=TEXT,
        fetched_at=TIMESTAMP,
        status=IntegerType(),
        redirect_to=TEXT,
        html=TEXT,
    ),
    "rival_sites": text_schema("site", "base_url", "search_template"),
    "price_list": _numbered(PRICE_LINE_SCHEMA),
    "catalogue_rows": _numbered(CATALOGUE_SCHEMA),
    "product_rows": _numbered(PRODUCT_SCHEMA),
    "lookup_rows": _numbered(LOOKUP_SCHEMA),
    "catalogue_files": schema(file_id=LONG, received_at=TIMESTAMP, body=BinaryType()),
    "price_files": schema(file_id=LONG, received_at=TIMESTAMP, body=BinaryType()),
    "match_reviews": schema(
        review_id=LONG, query_sku=TEXT, url=TEXT, same_product=BooleanType()
    ),
}
