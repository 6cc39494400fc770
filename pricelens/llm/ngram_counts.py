"""Count corpus n-grams for Kneser-Ney smoothing, with one exchange per order.

Each task pre-aggregates its n-grams before the shuffle. They are partitioned by the hash of the full n-gram, so
neither a frequent n-gram nor a frequent context causes skew. Counts are shuffled as :class:`Exchange` blocks
and aggregated again in the exchange's relay stages.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col

from pricelens.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    run_starts,
    iter_text_chunks,
    word_hashes,
)
from pricelens.llm.excerpts import TableSlice, TextChunks
from pricelens.llm.exchange import BLOCK_SCHEMA, Exchange, unpack_blocks
from pricelens.llm.hash_arrays import HashArrays, serialize_shard, write_shard_files
from pricelens.sources.scratch import materialize

# Reserved token ids (vocabulary ids start at _FIRST_ID), and the hash of the end-of-text token.
UNKNOWN, START, _FIRST_ID = 0, 1, 2
_END_HASH = 0
# A task flushes its word counts when it exceeds this many distinct words, and when it finishes.
_MAX_WORDS_IN_TASK = 1 << 20

# Indices of the per-n-gram aggregates: occurrences; distinct preceding words; and, over its extensions (the longer
# n-grams it is a prefix of), total occurrences, total count, and how many have a count of 1, 2 and 3+.
_OCCURRENCES, _PREDECESSORS, _EXTENDED, _TOTAL, _ONCE, _TWICE, _OFTEN = range(7)

# A step takes a shard id and its blocks, passes hashes and values to a store callback, and returns downstream blocks.
_Store = Callable[[np.ndarray, np.ndarray], None]
_Step = Callable[[int, pa.ChunkedArray, _Store], list[pa.RecordBatch]]


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    hashes, n_words = word_hashes(texts)
    token_indices, distinct_hashes = pd.factorize(
        np.insert(hashes, np.cumsum(n_words), _END_HASH)
    )
    return distinct_hashes, token_indices, n_words + 1


def distinct_tokens(chunk: pa.RecordBatch) -> np.ndarray:
    """Return the distinct token hashes in a chunk's ``text`` column, for use as vocabulary lookup keys."""
    return tokenize_texts(chunk["text"])[0]


def lag_tokens(
    values: np.ndarray, n_tokens: np.ndarray, fill_value: int | np.ndarray
) -> np.ndarray:
    """Lag values by one token along the last axis, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1, axis=-1)
    shifted[..., lengths_to_offsets(n_tokens)[:-1]] = fill_value
    return shifted


def build_ngrams(ids: np.ndarray, n_tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Build the n-gram ending at each token, as one array per position. Texts are left-padded with ``START``."""
    columns = [ids]
    while len(columns) < order:
        columns.insert(0, lag_tokens(columns[0], n_tokens, START))
    return columns


def count_words(texts: DataFrame, vocabulary: HashArrays) -> None:
    """Populate the vocabulary with (id, count) per token. Frequent tokens get small ids, which compress well."""

    def combine_and_partition(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, word_counts = _sum_by_hash(
            word_counts[0].view(np.uint64), word_counts, 1
        )
        return vocabulary.shard_of(hashes), word_counts

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_counts = empty_counts = np.zeros((2, 0), np.int64)
        for chunk in iter_text_chunks(batches):
            distinct_hashes, token_indices, _ = tokenize_texts(chunk["text"])
            word_counts = np.hstack(
                [
                    word_counts,
                    [distinct_hashes.view(np.int64), np.bincount(token_indices)],
                ]
            )
            hashes, word_counts = _sum_by_hash(
                word_counts[0].view(np.uint64), word_counts, 1
            )
            if len(hashes) > _MAX_WORDS_IN_TASK:
                yield exchange.send(word_counts, TaskContext.get().partitionId())
                word_counts = empty_counts
        yield exchange.send(word_counts, TaskContext.get().partitionId())

    def finalize_shard(
        shard: int, blocks: pa.ChunkedArray, store: _Store
    ) -> list[pa.RecordBatch]:
        partial_counts = unpack_blocks(blocks, 2)
        hashes, (_, counts) = _sum_by_hash(
            partial_counts[0].view(np.uint64), partial_counts, 1
        )
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        store(
            hashes, np.stack([_FIRST_ID + rank * vocabulary.n_shards + shard, counts])
        )
        return []

    exchange = Exchange(vocabulary.n_shards, combine_and_partition)
    _process_shards(
        exchange.relayed(texts.mapInArrow(compute_partial_counts, BLOCK_SCHEMA)),
        vocabulary,
        finalize_shard,
    ).collect()


def count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, tables: list[HashArrays]
) -> None:
    """Populate one count table per n-gram order. ``tables`` is sorted from the lowest order to the highest.

    The highest order stores raw counts. Lower orders store the continuation count (distinct preceding words)
    and the n-gram's context statistics: the sum of its extensions' counts and how many of them are 1, 2 and 3+.
    """

    def compute_partial_counts(
        chunk_id: int, chunk: pa.RecordBatch, vocab_table: HashArrays | TableSlice
    ) -> pa.RecordBatch:
        distinct_hashes, token_indices, n_tokens = tokenize_texts(chunk["text"])
        ids = vocab_table.lookup(distinct_hashes)[0][token_indices]
        return exchanges[-1].send(
            np.stack([*build_ngrams(ids, n_tokens, len(tables)), np.ones_like(ids)]),
            chunk_id,
        )

    chunks = TextChunks(texts)
    exchanges = [_ngram_exchange(table, order) for order, table in enumerate(tables, 1)]
    blocks = chunks.map(
        compute_partial_counts, BLOCK_SCHEMA, chunks.access(vocabulary, distinct_tokens)
    )
    for order in range(len(tables), 0, -1):
        step = _make_order_counter(exchanges[:order], is_highest=order == len(tables))
        blocks = _process_shards(
            exchanges[order - 1].relayed(blocks), tables[order - 1], step
        )
    blocks.collect()


def _ngram_exchange(table: HashArrays, order: int) -> Exchange:
    def combine_and_partition(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, aggregated = _sum_by_hash(hash_rows(columns[:order]), columns, order)
        return table.shard_of(hashes), aggregated

    return Exchange(table.n_shards, combine_and_partition)


def _make_order_counter(exchanges: list[Exchange], is_highest: bool) -> _Step:
    """Build the step that finalizes a shard of the last exchange and emits counts for the next lower order."""
    order = len(exchanges)

    def finalize_shard(
        shard: int, blocks: pa.ChunkedArray, store: _Store
    ) -> list[pa.RecordBatch]:
        aggregated = unpack_blocks(blocks, order + (1 if is_highest else 7))
        hashes, aggregated = _sum_by_hash(
            hash_rows(aggregated[:order]), aggregated, order
        )
        word_ids = aggregated[:order]
        stats = aggregated[order:]
        occurrences = stats[_OCCURRENCES]
        if is_highest:
            values = stats
        else:
            # Singleton extensions were not emitted, so infer them from the occurrences no other extension covers.
            stats[[_TOTAL, _ONCE]] += np.maximum(occurrences - stats[_EXTENDED], 0)
            values = stats[[_PREDECESSORS, _TOTAL, _ONCE, _TWICE, _OFTEN]]
        store(hashes, values)
        if order == 1:
            return []

        is_observed = occurrences > 0
        suffix_stats = np.vstack(
            [
                word_ids[1:, is_observed],
                occurrences[is_observed],
                np.ones(is_observed.sum(), np.int64),
            ]
        )
        should_emit = (occurrences > 1) | (is_observed & (word_ids[-2] == START))
        count = values[0, should_emit]
        zeros = np.zeros_like(count)
        extension_stats = [
            zeros,
            zeros,
            occurrences[should_emit],
            count,
            count == 1,
            count == 2,
            count > 2,
        ]
        context_stats = np.vstack([word_ids[:-1, should_emit], *extension_stats])
        return [
            exchanges[-2].send(suffix_stats, shard),
            exchanges[-2].send(context_stats, shard),
        ]

    return finalize_shard


def _process_shards(blocks: DataFrame, table: HashArrays, step: _Step) -> DataFrame:
    """Run ``step`` on each shard of a table and return the blocks it emits.

    If tasks cannot write the table directly, they return serialized shards under the negative target ``~shard``.
    """

    def process_shard(group: pa.Table) -> pa.Table:
        shard = group["target"][0].as_py()
        shard_files = []
        output_blocks = []

        def store(hashes: np.ndarray, values: np.ndarray) -> None:
            if table.is_mounted:
                table.write(shard, hashes, values)
            else:
                shard_files.append(
                    pa.record_batch(
                        {"target": [~shard], "block": [serialize_shard(hashes, values)]}
                    )
                )

        if len(input_blocks := group["block"].drop_null()):
            output_blocks = step(shard, input_blocks, store)
        else:
            store(np.zeros(0, np.uint64), np.zeros((table.n_values, 0), np.int64))
        return (
            pa.Table.from_batches(output_blocks + shard_files)
            if output_blocks or shard_files
            else group.slice(0, 0)
        )

    # Write empty shards too, so that a missing file is never mistaken for an empty shard.
    all_shards = blocks.sparkSession.range(table.n_shards, numPartitions=1).toDF(
        "target"
    )
    results = (
        blocks.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("target")
        .applyInArrow(process_shard, BLOCK_SCHEMA)
    )
    if table.is_mounted:
        return results
    results = materialize(results)
    shard_files = results.where("target < 0").select(
        bitwise_not("target").alias("shard"), col("block").alias("content")
    )
    write_shard_files(shard_files, table)
    return results.where("target >= 0")


def _sum_by_hash(
    hashes: np.ndarray, columns: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group by hash and return the sorted distinct hashes, with their key columns and the sums of the rest."""
    sort_indices = np.argsort(hashes)
    hashes = hashes[sort_indices]
    starts = run_starts(hashes)
    first_rows = sort_indices[starts]
    ends = np.append(starts, len(sort_indices))[1:] - 1
    aggregated = np.empty((len(columns), len(starts)), np.int64)
    for i, column in enumerate(columns):
        aggregated[i] = (
            column[first_rows]
            if i < n_keys
            else np.diff(np.cumsum(column[sort_indices])[ends], prepend=0)
        )
    return hashes[starts], aggregated
