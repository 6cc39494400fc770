"""Exact top-k search by inner product, which skips whole blocks of documents by their bounds.

The method is block-max pruning (Mallia, Suel and Tonellotto, 2024). A vector's components are its terms. The index
cuts the documents into blocks of consecutive ones, and keeps for each block every term's extremes and a forward
index of its documents. A query sums, term by term, the most that a block can add to a score. It visits the blocks
in falling order of that bound, and stops where the bound falls below its k-th score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from pricelens.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    padded_matrix,
    run_starts,
)
from pricelens.llm.frames import with_salt
from pricelens.sources.scratch import materialize

_QUERY_KEYS = ["query_id", "query_hash"]
_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
# After each wave, this many times as many segments have been searched as before it.
_WAVE_GROWTH = 8
# A task holds at most about this many bounds, and twice as many scores, at a time.
_CELLS = 1 << 21
# Small tables are cut into a segment per core, but into none with fewer weights than this.
_MIN_SEGMENT_WEIGHTS = 1 << 18
_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the integer ``weights`` floor(scale * x) of each ``embedding``.

    Rows whose vector is null, or holds a null or a number that is not finite, are left out.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", weights.alias("weights"))


@dataclass(frozen=True)
class BlockIndex:
    """A table with one row per block. The blocks of a ``segment`` are searched together, by one task at a time."""

    blocks: DataFrame
    n_segments: int


def build_block_index(
    vectors: DataFrame, block_size: int = 32, segment_weights: int = 1 << 22
) -> BlockIndex:
    """Index every row of (``vec_id``, ``weights``), in segments of about ``segment_weights`` weights at most.

    Rows are dealt to segments by id, so copies of one vector spread evenly. Vectors of very different lengths
    never share a segment, so a very long one widens no others. Weights are kept in the narrowest type that holds
    them all. Rows with a null id or vector are left out, a null weight counts as 0, a repeated row is indexed as
    often as it occurs, and further columns are ignored.
    """
    if block_size < 1 or segment_weights < 1:
        raise ValueError("blocks and segments cannot be empty")
    rows = with_salt(_select_valid_vectors(vectors), "vec_id", "salt")
    rows = rows.withColumn("width_bits", ceil(log2(greatest(size("weights"), lit(1)))))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    segment, n_segments = lit(None).cast("long"), 0
    widths = sorted(
        rows.groupBy("width_bits").agg(count("*"), *_min_max("weights")).collect()
    )
    weights_type = _narrowest_type(
        weight for _, _, *extremes in widths for weight in extremes
    )
    for bits, n_rows, *_ in widths:
        n_weights = n_rows << bits
        for_cores = min(cores, n_weights // _MIN_SEGMENT_WEIGHTS)
        n_parts = min(max(math.ceil(n_weights / segment_weights), for_cores), n_rows)
        dealt = n_segments + pmod(xxhash64("vec_id", "salt"), lit(n_parts))
        segment = when(col("width_bits") == bits, dealt).otherwise(segment)
        n_segments = n_segments + n_parts

    def index(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        weights = padded_matrix(
            members["weights"], max(flatten_list_array(members["weights"])[1].max(), 1)
        )
        order = order_by_similarity(weights, block_size)
        weights = weights[order]
        starts = np.arange(0, len(order), block_size)
        bounds = np.append(starts, len(order))
        width = weights.shape[1]
        per_block = np.arange(len(bounds)) * width
        return pa.table(
            {
                "segment": members["segment"][: len(starts)],
                "ids": to_list_array(np.asarray(members["vec_id"])[order], bounds),
                "maxima": to_list_array(
                    np.maximum.reduceat(weights, starts).ravel(), per_block
                ),
                "minima": to_list_array(
                    np.minimum.reduceat(weights, starts).ravel(), per_block
                ),
                "forward": to_list_array(weights.ravel(), bounds * width),
            }
        )

    block = f"segment long, ids array<long>, maxima {weights_type}, minima {weights_type}, forward {weights_type}"
    dealt = rows.select(
        segment.alias("segment"), "vec_id", col("weights").cast(weights_type)
    )
    blocks = (
        dealt.repartition(_num_partitions(n_segments), "segment")
        .groupBy("segment")
        .applyInArrow(index, block)
    )
    return BlockIndex(materialize(blocks), n_segments)


def top_k_search(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    batch_weights: int = 1 << 22,
) -> DataFrame:
    """The ``k`` indexed rows with the highest inner product for each query (``vec_id``, ``weights``), exactly.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the smaller id, and a query gets
    all rows if there are fewer than ``k``. With ``skip_own_id`` it never finds a row with its own id. A shorter vector
    counts as padded with zeros, so an empty one scores 0 with all. Queries with a null id or vector are left out,
    repeated ones are answered once, and further columns are ignored. An empty table on either side gives no rows.
    Weights so large that a score might not fit into 64 bits are refused.

    Queries are cut into batches of about ``batch_weights`` weights. Each batch meets each segment in a task that
    returns at most ``k`` rows per query, so neither side is broadcast or has to fit into one machine. Segments are
    searched in growing waves, and a query enters each wave with the k-th result that it has so far. Bounds are held
    against that, and only better rows come back, so a query's hits grow with the logarithm of the number of segments.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    # Hashes skip nulls, so they would not tell [1, null] from [null, 1].
    without_nulls = transform("weights", lambda weight: coalesce(weight, lit(0)))
    asked = materialize(
        _select_valid_vectors(queries)
        .select("vec_id", without_nulls)
        .toDF("query_id", "query")
        .distinct()
    )
    n_weights, *extremes = asked.agg(
        F.sum(size("query") + 1), *_min_max("query")
    ).first()
    n_batches = max(math.ceil((n_weights or 0) / batch_weights), 1)
    asked = asked.select(
        "query_id",
        xxhash64("query").alias("query_hash"),
        pmod(xxhash64("query_id", "query"), lit(n_batches)).alias("batch"),
        col("query").cast(_narrowest_type(extremes)),
    )
    cores = asked.sparkSession.sparkContext.defaultParallelism
    first, *later = _waves(
        index.n_segments, max(math.ceil(cores / n_batches), _WAVE_GROWTH)
    )
    unanswered = asked.withColumns({"kth_score": lit(_NO_SCORE), "kth_id": lit(_NO_ID)})
    best = _rank_top_k(_hits(index, first, unanswered, n_batches, k, skip_own_id), k)
    for wave in later:
        best = materialize(best)
        kth = (
            best.where(col("rank") == k)
            .select(*_QUERY_KEYS, "score", "vec_id")
            .toDF(*_QUERY_KEYS, "kth_score", "kth_id")
        )
        so_far = asked.join(kth, _QUERY_KEYS, "left")
        best = _rank_top_k(
            _hits(index, wave, so_far, n_batches, k, skip_own_id).unionByName(
                best.drop("rank")
            ),
            k,
        )
    return best.select("query_id", "rank", "vec_id", "score")


def _waves(n_segments: int, n_first: int) -> Iterator[range]:
    """The segments of each wave. There is always a first."""
    start, end = 0, n_first
    while end < n_segments:
        yield range(start, end)
        start, end = end, end * _WAVE_GROWTH
    yield range(start, n_segments)


def _hits(
    index: BlockIndex,
    wave: range,
    asked: DataFrame,
    n_batches: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """From each segment of a wave, each query's ``k`` best rows among those that beat its ``kth_score, kth_id``."""

    def search(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        query, ids, scores = np.zeros((3, 0), np.int64)
        if len(blocks) and len(batch):
            own_ids = np.asarray(batch["query_id"]) if skip_own_id else None
            to_beat = np.column_stack(
                [
                    batch["kth_score"].fill_null(_NO_SCORE),
                    batch["kth_id"].fill_null(_NO_ID),
                ]
            )
            query, ids, scores = Segment(blocks).search(
                batch["query"], k, own_ids, to_beat
            )
        return pa.table(
            {name: batch[name].take(query) for name in _QUERY_KEYS}
            | {"vec_id": ids, "score": scores}
        )

    n_tasks = _num_partitions(len(wave) * n_batches)
    blocks = index.blocks.where(col("segment").between(wave.start, wave.stop - 1))
    blocks = blocks.withColumn(
        "for_batch", _explode_range(range(n_batches))
    ).repartition(n_tasks, "segment", "for_batch")
    batches = asked.withColumn("for_segment", _explode_range(wave)).repartition(
        n_tasks, "for_segment", "batch"
    )
    meetings = blocks.groupBy("segment", "for_batch").cogroup(
        batches.groupBy("for_segment", "batch")
    )
    return meetings.applyInArrow(search, _HIT_SCHEMA)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("long"), col("weights").cast("array<long>")
    ).dropna()


def _min_max(weights: str) -> tuple[Column, Column]:
    return F.min(array_min(weights)), F.max(array_max(weights))


def _narrowest_type(extremes: Iterable[int | None]) -> str:
    """The type of array in which all weights between some extremes take the fewest bytes."""
    n_bits = max(
        (
            max(weight, ~weight).bit_length() + 1
            for weight in extremes
            if weight is not None
        ),
        default=1,
    )
    types = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}
    return next(f"array<{name}>" for width, name in types.items() if n_bits <= width)


def _explode_range(numbers: range) -> Column:
    """One row for each of some consecutive numbers."""
    return explode(
        F.slice(
            sequence(lit(numbers.start).cast("long"), lit(numbers.stop)),
            1,
            len(numbers),
        )
    )


def _num_partitions(n_groups: int) -> int:
    """Enough partitions that few groups, each of which is much work in few bytes, have to share one."""
    return min(max(2 * n_groups, 1), 1 << 20)


def order_by_similarity(weights: np.ndarray, block_size: int) -> np.ndarray:
    """An order of the rows in which similar ones share a block, which tightens its bounds.

    The rows are halved again and again, at a block boundary, along the line between two that lie far apart.
    """
    order = np.arange(len(weights))
    ranges = [(0, len(weights))]
    while ranges:
        start, end = ranges.pop()
        if end - start > block_size:
            rows = weights[order[start:end]].astype(np.float64)
            rows -= rows.mean(axis=0)
            outermost = rows[np.einsum("ij,ij->i", rows, rows).argmax()]
            line = outermost - rows[(rows @ outermost).argmin()]
            order[start:end] = order[start:end][np.argsort(rows @ line, kind="stable")]
            middle = start + math.ceil((end - start) / (2 * block_size)) * block_size
            ranges += [(start, middle), (middle, end)]
    return order


class Segment:
    """The blocks of one segment as arrays. ``n_scored`` counts the visits of a query to a block."""

    def __init__(self, blocks: pa.Table) -> None:
        sizes = flatten_list_array(blocks["ids"])[1]
        self.ids = padded_matrix(blocks["ids"])
        self.is_filled = np.arange(sizes.max()) < sizes[:, None]
        self.lowest_ids = np.where(self.is_filled, self.ids, _NO_ID).min(axis=1)
        self.extremes = np.hstack(
            [padded_matrix(blocks["maxima"]), padded_matrix(blocks["minima"])]
        )
        self.forward = padded_matrix(blocks["forward"]).reshape(*self.ids.shape, -1)
        self.n_scored = 0

    def search(
        self,
        queries: pa.Array | pa.ChunkedArray,
        k: int,
        own_ids: np.ndarray | None = None,
        to_beat: np.ndarray | None = None,
    ) -> np.ndarray:
        """The best rows of each query, as three arrays: the position of the query, the id found, and the score.

        ``to_beat`` has for each query a score and an id. Rows that would not rank before these are not looked for.
        """
        n_blocks, block_size, width = self.forward.shape
        k, found = min(k, self.ids.size), []
        step = max(_CELLS // max(n_blocks, block_size, 2 * width, k), 1)
        to_beat = (
            np.full((len(queries), 2), (_NO_SCORE, _NO_ID))
            if to_beat is None
            else to_beat
        )
        for first in range(0, len(queries), step):
            part = slice(first, first + step)
            skipped = None if own_ids is None else own_ids[part]
            ids, scores = self._best(
                padded_matrix(queries[part], width), k, skipped, to_beat[part]
            )
            query, place = np.nonzero(
                (scores != to_beat[part, :1]) | (ids != to_beat[part, 1:])
            )
            found.append(
                np.stack([query + first, ids[query, place], scores[query, place]])
            )
        return np.hstack(found)

    def _best(
        self,
        queries: np.ndarray,
        k: int,
        own_ids: np.ndarray | None,
        to_beat: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each round takes the next blocks of all unfinished queries, twice as many as the round before.

        A query's list begins as ``k`` copies of the result to beat.
        """
        queries = queries.astype(self._exact_type(queries))
        # A negative weight gains most from a term's minimum.
        by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = (by_sign @ self.extremes.T.astype(queries.dtype)).astype(np.int64)
        order = np.argsort(-bounds, axis=1)
        forward = self.forward.astype(queries.dtype)
        best_scores = to_beat[:, :1].repeat(k, axis=1)
        best_ids = to_beat[:, 1:].repeat(k, axis=1)

        def beats_kth(
            query: np.ndarray, scores: np.ndarray, ids: np.ndarray
        ) -> np.ndarray:
            kth = best_scores[query, -1]
            return (scores > kth) | ((scores == kth) & (ids < best_ids[query, -1]))

        active, n_done = np.arange(len(queries)), 0
        while n_done < len(forward):
            active = active[
                bounds[active, order[active, n_done]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            n_next = max(
                min(n_done, 2 * _CELLS // (len(active) * self.ids.shape[1])), 1
            )
            next_blocks = order[active, n_done : n_done + n_next]
            query, block = np.repeat(active, next_blocks.shape[1]), next_blocks.ravel()
            is_open = beats_kth(query, bounds[query, block], self.lowest_ids[block])
            query, block, scores = _score_blocks(
                queries, forward, query[is_open], block[is_open]
            )
            self.n_scored, n_done = self.n_scored + len(block), n_done + n_next

            visit, slot = np.nonzero(
                scores >= best_scores[query, -1:].astype(scores.dtype)
            )
            query, block, scores = (
                query[visit],
                block[visit],
                scores[visit, slot].astype(np.int64),
            )
            ids = self.ids[block, slot]
            enters = self.is_filled[block, slot] & beats_kth(query, scores, ids)
            if own_ids is not None:
                enters &= ids != own_ids[query]
            _merge_top_k(
                best_ids, best_scores, query[enters], ids[enters], scores[enters]
            )
        return best_ids, best_scores

    def _exact_type(self, queries: np.ndarray) -> type:
        """The fastest type in which no sum of products of these queries is rounded."""
        largest = (
            np.abs(self.extremes.astype(np.float64))
            .max(axis=0)
            .reshape(2, -1)
            .max(axis=0)
        )
        reach = (np.abs(queries.astype(np.float64)) @ largest).max()
        for number_type, limit in (
            (np.float32, 2**24),
            (np.float64, 2**52),
            (np.int64, 2**63 - 2**40),
        ):
            if reach < limit:
                return number_type
        raise OverflowError("the weights are too large for scores of 64 bits")


def _score_blocks(
    queries: np.ndarray, forward: np.ndarray, query: np.ndarray, block: np.ndarray
) -> tuple:
    """The visits ordered by block, with their scores. A block's forward index is read once for all its visitors."""
    by_block = np.argsort(block.astype(np.min_scalar_type(len(forward))), kind="stable")
    query, block = query[by_block], block[by_block]
    scores = np.empty((len(block), forward.shape[1]), forward.dtype)
    starts = run_starts(block).tolist()
    for start, end in zip(starts, [*starts[1:], len(block)]):
        np.matmul(
            queries[query[start:end]], forward[block[start]].T, out=scores[start:end]
        )
    return query, block, scores


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Enter some results into the sorted lists of their queries."""
    k, (changed, n_new) = best_ids.shape[1], np.unique(query, return_counts=True)
    ids = np.append(best_ids[changed], ids)
    scores = np.append(best_scores[changed], scores)
    ranked = np.lexsort((ids, ~scores, np.append(np.repeat(changed, k), query)))
    kept = ranked[lengths_to_offsets(n_new + k)[:-1, None] + np.arange(k)]
    best_ids[changed], best_scores[changed] = ids[kept], scores[kept]
