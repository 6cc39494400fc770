"""Document keys, and helpers for joining results back to documents without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from pricelens.operators.counting import with_row_numbers
from pricelens.operators.joins import find_hot_keys, is_hot_key, skew_join
from pricelens.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
_COPIES_PER_BLOCK = 1000


def document_key() -> Column:
    """Build a non-null composite key from the document id and text hash. It sorts by id, with null ids last.

    Rows with the same key count as one document, and every operator treats them identically.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def with_salt(rows: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Add a salt column that is unique per row for hot keys and otherwise null, which hash functions ignore.

    Duplicate rows get distinct salts too. They are counted and then regenerated with sequence numbers, so salts
    are independent of input order and deterministic across task retries.
    """
    null_salt = lit(None).cast("long")
    if not (hot_keys := find_hot_keys(rows, [key])):
        return rows.withColumn(salt_col, null_salt)
    row_hash, first, last = (
        f"{salt_col}_{suffix}" for suffix in ("row_hash", "first", "last")
    )
    salted = (
        rows.where(is_hot_key([key], hot_keys))
        .select(struct("*").alias("row"))
        .groupBy("row")
        .count()
        .select(
            "row.*",
            xxhash64(to_json("row")).alias(row_hash),
            (col("count") - 1).alias(last),
        )
        .withColumn(first, explode(sequence(lit(0), last, lit(_COPIES_PER_BLOCK))))
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            row_hash,
            first,
        )
        .withColumn(
            salt_col,
            explode(sequence(first, least(col(first) + _COPIES_PER_BLOCK - 1, last))),
        )
        .withColumn(salt_col, xxhash64(row_hash, salt_col))
        .drop(row_hash, first, last)
    )
    return (
        rows.where(~is_hot_key([key], hot_keys))
        .withColumn(salt_col, null_salt)
        .union(salted)
    )


def with_positions(rows: DataFrame, order: str) -> DataFrame:
    """Add a 1-based ``position`` using a distributed sort on the ``order`` column, salting ties to avoid skew."""
    salted = (
        with_salt(rows, order, "salt")
        .withColumn(order, struct(order, "salt"))
        .drop("salt")
    )
    return with_row_numbers(salted, order, "position").withColumn(
        order, col(order)[order]
    )


def broadcast_if_small(
    rows: DataFrame, row_bytes: Column | int = ROW_BYTES
) -> DataFrame:
    """Materialize the rows and add a broadcast hint if they are small enough. Larger inputs use a shuffle join."""
    materialized = materialize(rows)
    return (
        broadcast(materialized)
        if _is_broadcastable(materialized, row_bytes)
        else materialized
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    row_bytes: Column | int = ROW_BYTES,
) -> DataFrame:
    """Inner join with ``lookup``, broadcasting it if it is small enough and salting hot keys otherwise."""
    materialized = materialize(lookup)
    if _is_broadcastable(materialized, row_bytes):
        return rows.join(broadcast(materialized), keys)
    return skew_join(materialize(rows), materialized, keys)


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose :func:`document_key` is in the single-column ``excluded_keys``, preserving all columns."""
    keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed.join(
        broadcast_if_small(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")
