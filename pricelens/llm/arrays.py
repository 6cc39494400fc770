"""Helpers for processing Arrow text batches as flat NumPy arrays in byte- and word-level operators."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per chunk, which bounds task memory. A longer text is processed on its own, without splitting.
CHUNK_BYTES = 4 << 20
# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD = 32
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            # Arrow's pool would otherwise retain memory freed by earlier chunks, where NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    data, offsets = text_bytes(texts)
    padded = np.insert(data, offsets[:-1], ord(" ")).tobytes().lower() + b" " * 8
    codes = np.frombuffer(padded, np.uint8)
    is_space = (codes == ord(" ")) | (codes - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(
        mix64(lengths) ^ (uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD, 8):
        block = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTES[np.minimum(lengths[pending] - byte_offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[lengths[pending] > byte_offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column).fill_null(0), np.int64
    )


def padded_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a matrix, truncating or zero-padding rows to ``width`` (default: the longest list)."""
    values = np.asarray(pc.list_flatten(column).fill_null(0))
    lengths = np.asarray(pc.list_value_length(column))
    width = lengths.max(initial=0) if width is None else width
    if (lengths > width).any():
        values = values[
            concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, width))
        ]
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
