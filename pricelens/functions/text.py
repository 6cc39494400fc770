"""Column expressions for parsing and normalizing prices, SKUs, names and stock statuses."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    array_size,
    array_union,
    btrim,
    col,
    concat,
    get,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    try_divide,
    upper,
    when,
    zip_with,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property: those accepted by ``str.isspace``, minus four ASCII separators.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)

# Stock status labels used by the shop.
IN_STOCK = "In Stock"
NOT_IN_STOCK = "Not In Stock"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    The array is added to itself at offsets 1, 2, 4, ...; appending one sum at a time would take quadratic time.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2.0, exponent).cast("int")), sums)
        return zip_with(
            sums,
            F.slice(shifted, 1, array_size(sums)),
            lambda left, right: left + right,
        )

    return aggregate(
        sequence(lit(0), log2(array_size(numbers)).cast("int")), numbers, add_shifted
    )


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the text is non-null and non-empty. Never returns null."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match, or null if there is none (``regexp_extract`` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def amount(text: ColumnOrName) -> Column:
    """Parse an amount by removing everything except digits and dots: ``C$ 1,234.50`` becomes 1234.5.

    Returns null if there are no digits or more than one dot.
    """
    return regexp_replace(text, "[^0-9.]+", "").try_cast("double")


def printed_number(text: ColumnOrName) -> Column:
    """Parse a single formatted number with a decimal point or comma: ``1 234,50 $`` becomes 1234.5.

    Returns null if the text contains no number, multiple numbers or invalid digit grouping.
    """
    pattern = r"\A\D*?(?<![.,])([0-9]{1,3}(?:[\h.,'][0-9]{3})++|[0-9]++)(?:[.,]([0-9]{1,2}))?\D*+\z"
    integer_part = regexp_replace(regexp_extract(text, pattern, 1), r"\D", "")
    return concat(integer_part, lit("."), regexp_extract(text, pattern, 2)).try_cast(
        "double"
    )


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is positive, otherwise null."""
    return when(to_column(number) > 0, to_column(number))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a formatted count such as ``1,024`` as an integer, returning null for any other text."""
    digits = translate(strip(text), ",", "")
    return regexp_extract(digits, r"\A([0-9]{1,18})\z", 1).try_cast("bigint")


def is_available(stock_status: ColumnOrName) -> Column:
    """Check whether the status indicates that the product is in stock. Never returns null."""
    status = to_column(stock_status)
    return (
        status.isNotNull() & status.contains(IN_STOCK) & ~status.contains(NOT_IN_STOCK)
    )


def search_term(sku: ColumnOrName) -> Column:
    """Convert a SKU to a competitor search term by removing dashes and spaces."""
    return translate(sku, "- ", "")


def code(identifier: ColumnOrName) -> Column:
    """Normalize an identifier by keeping only ASCII letters and digits and converting to uppercase."""
    return upper(regexp_replace(identifier, "[^A-Za-z0-9]+", ""))


def plain_code(identifier: ColumnOrName) -> Column:
    """Normalize an identifier and strip leading zeros. Returns null if no digit remains, as with ``N/A``."""
    return regexp_extract_or_null(code(identifier), r"\A0*+([A-Z]*+[0-9].*)")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase words made of Unicode letters and digits."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two word arrays. Returns null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
