"""Shuffle integer columns as compressed blocks, since one row per entry would be several times larger.

Each sender emits one block per target. With very many targets, each block would hold only a few entries, so the
shuffle runs in multiple hops: each relay merges the blocks of several senders for a target range and forwards them.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from pricelens.llm.arrays import CHUNK_BYTES, lengths_to_offsets, run_starts

BLOCK_SCHEMA = "target long, block binary"
# Above this many blocks per text chunk, the block overhead outweighs the cost of an extra shuffle.
MAX_FAN_OUT = 8192

# Returns each entry's target and the entries to send, which may be pre-aggregated.
Route = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Exchange:
    """Routes entries to zero-based target ids, emitting at most ``MAX_FAN_OUT`` blocks per send."""

    def __init__(self, n_targets: int, route: Route) -> None:
        n_hops = 1
        while MAX_FAN_OUT**n_hops < n_targets:
            n_hops += 1
        fan_out = min(math.ceil(n_targets ** (1 / n_hops)), MAX_FAN_OUT)
        self._route = route
        self._spans = [fan_out**hops_left for hops_left in reversed(range(n_hops))]

    def send(self, columns: np.ndarray, sender_id: int, hop: int = 0) -> pa.RecordBatch:
        """Pack entries into ``BLOCK_SCHEMA`` rows. ``sender_id`` must be stable across task retries.

        Each target range has as many relays as targets, and ``sender_id`` selects which relay is used.
        """
        (targets, columns), span = self._route(columns), self._spans[hop]
        return _pack_blocks(
            (
                targets
                if span == 1
                else targets.astype(np.int64) // span * span + sender_id % span
            ),
            columns,
        )

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks through any remaining hops, so that each is addressed to its final target."""
        for hop in range(1, len(self._spans)):
            blocks = (
                blocks.repartition("target")
                .sortWithinPartitions("target")
                .mapInArrow(self._relay(hop), BLOCK_SCHEMA)
            )
        return blocks

    def _relay(self, hop: int) -> Callable:
        def forward_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for relay_id, batch in iter_target_batches(batches):
                yield self.send(unpack_blocks(batch["block"]), relay_id, hop)

        return forward_blocks


def iter_target_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (target, batch) pairs from blocks sorted by target. Batch size is bounded regardless of sender count."""
    for batch in batches:
        targets = np.asarray(batch["target"])
        sizes = pc.binary_length(batch["block"]).fill_null(0).to_numpy()
        starts = run_starts(targets, np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield int(targets[start]), batch.slice(start, end - start)


def _pack_blocks(targets: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Encode one block per target: a header of column byte widths, then each byte plane compressed separately.

    Each block is sorted by its first column, which is delta-encoded.
    """
    order = np.argsort(columns[0].view(np.uint64))
    order = order[np.argsort(targets[order], kind="stable")]
    starts, columns = run_starts(targets[order]), columns.take(order, axis=1)
    previous = np.roll(columns[0], 1)
    previous[starts] = 0
    columns[0] -= previous
    widths = [
        (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    # The decoder infers the entry count from the byte count, so each entry needs at least one byte.
    widths[0] = max(widths[0], 1)
    planes = [
        plane
        for column, width in zip(columns, widths)
        for plane in np.ascontiguousarray(
            column.view(np.uint8).reshape(-1, 8)[:, :width].T
        )
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [bytes([len(widths), *widths])]
        for plane in planes:
            parts += [
                stream.compress(plane[start:end]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        blocks.append(b"".join([*parts, stream.flush()]))
    return pa.record_batch(
        {
            "target": targets[order[starts]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, n_columns: int | None = None
) -> np.ndarray:
    """Decode and concatenate blocks, zero-filling missing columns. ``n_columns`` defaults to the widest block's."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for block in blocks.to_pylist():
        widths, payload = block[1 : 1 + block[0]], block[1 + block[0] :]
        parts.append(
            (
                widths,
                np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                    sum(widths), -1
                ),
            )
        )
    offsets = lengths_to_offsets([planes.shape[1] for _, planes in parts])
    column_bytes = np.zeros(
        (n_columns or max(len(widths) for widths, _ in parts), offsets[-1], 8), np.uint8
    )
    columns = column_bytes.view(np.int64)[:, :, 0]
    for (widths, planes), start, end in zip(parts, offsets, offsets[1:]):
        plane_indices = (
            (column, byte)
            for column, width in enumerate(widths)
            for byte in range(width)
        )
        for (column, byte), plane in zip(plane_indices, planes):
            column_bytes[column, start:end, byte] = plane
        np.cumsum(columns[0, start:end], out=columns[0, start:end])
    return columns
