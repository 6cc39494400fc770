"""Process text chunks with lookups against hash tables of any size.

Small tables are memory-mapped on every worker, so the texts are not shuffled. For a larger table, each chunk sends
its distinct hashes to the tasks that hold their shards and receives a table slice with only the matching entries.
Workers then need only one shard in memory at a time. Both strategies produce the same results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from pricelens.llm.arrays import CHUNK_BYTES, run_starts, iter_text_chunks
from pricelens.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    iter_target_batches,
    unpack_blocks,
)
from pricelens.llm.frames import ROW_BYTES
from pricelens.llm.hash_arrays import HashArrays, fits_on_worker, shard_rows
from pricelens.sources.scratch import materialize


class TableSlice:
    """A subset of a :class:`HashArrays` table, built from a hash column followed by the value columns."""

    def __init__(self, entries: np.ndarray) -> None:
        entries = entries.take(np.argsort(entries[0]), axis=1)
        self._hashes = entries[0]
        self._values = entries[1:]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one array per value column, with zeros for missing hashes."""
        if not len(self._hashes):
            return np.zeros((len(self._values), len(hashes)), np.int64)
        indices = np.searchsorted(self._hashes, hashes.view(np.int64)).clip(
            max=len(self._hashes) - 1
        )
        return self._values[:, indices] * (
            self._hashes[indices] == hashes.view(np.int64)
        )


@dataclass(frozen=True)
class TableAccess:
    """A lookup table and its per-chunk slices in ``excerpts``. Without slices, the table is memory-mapped."""

    table: HashArrays
    excerpts: DataFrame | None = None


class TextChunks:
    """Rows with a ``text`` column, in size-bounded chunks. Callbacks also get one table per :class:`TableAccess`."""

    def __init__(self, texts: DataFrame) -> None:
        self._texts = texts
        self._spark = texts.sparkSession

    def access(
        self,
        table: HashArrays,
        get_hashes: Callable[..., np.ndarray],
        *accesses: TableAccess,
    ) -> TableAccess:
        """Make the table entries for ``get_hashes(chunk, *tables)`` available to each chunk."""
        if fits_on_worker(self._spark, table):
            return TableAccess(table)
        to_shards = Exchange(
            table.n_shards,
            lambda request: (table.shard_of(request[0].view(np.uint64)), request),
        )
        to_chunks = Exchange(self._n_chunks, lambda response: (response[-1], response))

        def build_requests(
            chunk_id: int, chunk: pa.RecordBatch, *tables: HashArrays | TableSlice
        ) -> pa.RecordBatch:
            hashes = np.sort(get_hashes(chunk, *tables).view(np.int64))
            hashes = hashes[run_starts(hashes)]
            return to_shards.send(
                np.stack([hashes, np.full_like(hashes, chunk_id)]), chunk_id
            )

        def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, batch in iter_target_batches(batches):
                if not batch["block"][0].is_valid:
                    shard_table = table.one_shard(shard, batch["content"][0].as_py())
                if len(blocks := batch["block"].drop_null()):
                    hashes, chunk_ids = unpack_blocks(blocks, 2)
                    values = shard_table.lookup(hashes.view(np.uint64))
                    yield to_chunks.send(
                        np.vstack([hashes, values, chunk_ids])[:, values.any(axis=0)],
                        shard,
                    )

        # Each shard's own row has a null block, so it sorts before the requests for that shard.
        shards = shard_rows(self._spark, table).withColumnRenamed("shard", "target")
        requests = to_shards.relayed(
            self._map_numbered(build_requests, BLOCK_SCHEMA, accesses)
        )
        by_shard = requests.unionByName(shards, allowMissingColumns=True).repartition(
            "target"
        )
        responses = by_shard.sortWithinPartitions(
            "target", isnotnull("block")
        ).mapInArrow(respond, BLOCK_SCHEMA)
        return TableAccess(table, materialize(to_chunks.relayed(responses)))

    def map(
        self, func: Callable[..., pa.RecordBatch], schema: str, *accesses: TableAccess
    ) -> DataFrame:
        """Apply ``func(chunk_id, chunk, *tables)`` to each chunk. Chunk ids are stable across task retries."""
        if any(access.excerpts is not None for access in accesses):
            return self._map_numbered(func, schema, accesses)
        tables = [access.table for access in accesses]

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for position, chunk in enumerate(iter_text_chunks(batches)):
                yield func(
                    hash((TaskContext.get().partitionId(), position)), chunk, *tables
                )

        return self._texts.mapInArrow(map_partition, schema)

    @cached_property
    def _n_chunks(self) -> int:
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        return math.ceil(
            (self._texts.agg(F.sum(row_bytes)).first()[0] or 1) / CHUNK_BYTES
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        """Assign chunk ids by row position to spread duplicates, and materialize to keep the assignment stable."""
        chunk_id = pmod(xxhash64(monotonically_increasing_id()), lit(self._n_chunks))
        return materialize(self._texts.withColumn("chunk", chunk_id))

    def _map_numbered(
        self,
        func: Callable[..., pa.RecordBatch],
        schema: str,
        accesses: tuple[TableAccess, ...],
    ) -> DataFrame:
        tables = [access.table for access in accesses]
        sliced_positions = [
            position
            for position, access in enumerate(accesses)
            if access.excerpts is not None
        ]

        def map_chunk(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            chunk_tables = list(tables)
            for position in sliced_positions:
                table_blocks = blocks["block"].filter(
                    pc.equal(blocks["position"], position)
                )
                chunk_tables[position] = TableSlice(
                    unpack_blocks(table_blocks, tables[position].n_values + 2)[:-1]
                )
            (chunk,) = rows.combine_chunks().to_batches()
            return pa.Table.from_batches(
                [func(chunk["chunk"][0].as_py(), chunk, *chunk_tables)]
            )

        slices = reduce(
            DataFrame.unionByName,
            (
                accesses[position].excerpts.withColumn("position", lit(position))
                for position in sliced_positions
            ),
            self._spark.createDataFrame([], f"{BLOCK_SCHEMA}, position int"),
        )
        return (
            self._numbered.groupBy("chunk")
            .cogroup(slices.groupBy("target"))
            .applyInArrow(map_chunk, schema)
        )
