"""Fingerprints for detecting changes to the inputs of a saved result."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def fingerprint(tables: Sequence[DataFrame], *settings: str) -> str:
    """Return a short digest of the tables' contents and the given settings, independent of row order."""

    def compute_checksum(df: DataFrame) -> tuple:
        # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).first())

    return sha256(
        repr([*map(compute_checksum, tables), *settings]).encode()
    ).hexdigest()[:16]
