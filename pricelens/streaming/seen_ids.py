"""Exact streaming deduplication, with state that grows with the number of gaps in the id sequence.

``dropDuplicates`` stores every key it has seen, and expiring keys with a watermark drops late rows. A fetcher's
sequential ids are dense, so the state here is one value per block of ids: the boundaries of the ranges seen so far,
or a bitmap if that is smaller. A late row closes its gap, and a full block takes two bytes.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_BLOCK_BITS = 16
BLOCK_IDS = 1 << _BLOCK_BITS
_BITMAP_BYTES = BLOCK_IDS // 8
# Rows pass through pandas as JSON, which unlike pandas dtypes preserves nulls, 64-bit integers and timestamps.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row of a stream for each 64-bit id, however late it arrives. The id must not be null."""
    keyed_df = df.select(
        shiftright(id_column, _BLOCK_BITS).alias("block"),
        col(id_column).bitwiseAND(BLOCK_IDS - 1).alias("offset"),
        to_json(struct("*"), _TIMESTAMP_OPTIONS).alias("row"),
    )
    deduplicated_df = keyed_df.groupBy("block").applyInPandasWithState(
        _filter_unseen_rows,
        "row string",
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(
        inline(array(from_json("row", df.schema, _TIMESTAMP_OPTIONS)))
    )


def encode_seen_flags(seen_flags: np.ndarray) -> bytes:
    """Encode a block's flags as range boundaries or, if no larger, a bitmap. The byte length identifies the format."""
    boundaries = np.flatnonzero(np.diff(seen_flags, prepend=False)).astype("<u2")
    return (
        boundaries.tobytes()
        if boundaries.nbytes < _BITMAP_BYTES
        else np.packbits(seen_flags).tobytes()
    )


def decode_seen_flags(state: bytes) -> np.ndarray:
    """Decode the output of :func:`encode_seen_flags` into a block's flags."""
    if len(state) == _BITMAP_BYTES:
        return np.unpackbits(np.frombuffer(state, np.uint8)).astype(bool)
    is_boundary = np.zeros(BLOCK_IDS, bool)
    is_boundary[np.frombuffer(state, "<u2")] = True
    return np.logical_xor.accumulate(is_boundary)


def _filter_unseen_rows(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen_flags = decode_seen_flags(state.get[0] if state.exists else b"")
    for pdf in frames:
        unseen_pdf = pdf[~seen_flags[pdf["offset"]]].drop_duplicates("offset")
        seen_flags[unseen_pdf["offset"]] = True
        yield unseen_pdf[["row"]]
    state.update((encode_seen_flags(seen_flags),))
