"""Detect near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its nearest :mod:`.pivots` in rank order and added to the inverted lists of the first
few. Vectors in the same list that share enough pivots become candidate pairs, which are verified by cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricelens.llm.arrays import to_list_array, lengths_to_offsets
from pricelens.llm.frames import lookup_join, broadcast_if_small
from pricelens.llm.pivots import MATRIX_CELLS, Pivots, to_unit_vectors
from pricelens.llm.regions import (
    LINKS_SCHEMA,
    Sets,
    link_classes,
    summarize_links,
    split_into_tiles,
    with_mark,
)
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

_MIN_PIVOTS = 64
# Cap on the total number of pivot values, since pivots are collected and broadcast. One pivot is always allowed.
_MAX_PIVOT_VALUES = 1 << 23
# Sentinel list id for vectors with no assigned pivot.
_NO_PIVOT = -1
_ENTRY_COLUMNS = [
    "region",
    "label",
    "class_key",
    "node",
    "copies",
    "embedding",
    "nearest",
    "marks",
]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    label: str | None = "label",
    *,
    recall: float = 0.99,
    list_size: int = 1000,
    max_pivots: int = 16_384,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) that share a label and have cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id`` (the lowest id in its
    connected component) and ``kept`` (whether the row has that id) for every row. Similarities are verified in double
    precision, so no pair below the threshold is linked.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite value. Vectors of different dimensions are never linked; those outside the dominant dimension are
    compared by brute force within their own dimension. Duplicate rows link to each other, empty input returns no
    rows, and extra columns are ignored. With ``label=None``, rows are compared regardless of label.

    Args:
        recall: target recall for pairs exactly at the threshold, used to size the index. More similar pairs have
            higher recall. A value of 1 compares every pair, at quadratic cost.
        list_size: longer inverted lists are verified in tiles of this many entries; no entries are dropped.
        max_pivots: maximum number of vectors sampled as pivots. Every row is still indexed.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1 and min(list_size, max_pivots) >= 1):
        raise ValueError(
            "threshold and recall lie in (0, 1], and there must be room for an entry and a pivot"
        )
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    df = embeddings.select(
        col("vec_id").cast("long"),
        vector,
        (col(label) if label else lit(0)).alias("label"),
    )
    df = df.withColumn("class_key", when(is_valid, xxhash64("label", vector)))

    # Collapse exact duplicates into equivalence classes so that each group costs no more than a single vector.
    classes = materialize(
        df.where(isnotnull("class_key"))
        .groupBy("class_key", "label", vector)
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    pivots = Pivots.fitted(_sample_unit_vectors(classes, max_pivots), threshold, recall)
    indexed = materialize(_with_nearest_pivots(classes, pivots, threshold))
    postings = _split_into_tiles(
        _build_inverted_lists(indexed, pivots.n_lists), list_size
    )
    links = _verified(postings, threshold, pivots.min_shared).unionByName(
        _core_links(indexed)
    )
    components = link_classes(classes.select("class_key", "node", "copies"), links)
    return (
        skew_join(df.select("vec_id", "class_key"), components, ["class_key"], "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _sample_unit_vectors(classes: DataFrame, max_pivots: int) -> np.ndarray:
    """Sample unit vectors of the dominant dimension. The sample size balances indexing and verification costs."""
    sizes = classes.groupBy(size("embedding").alias("width"), "label").count()
    dominant = (
        sizes.groupBy("width")
        .agg(F.max("count").alias("largest"))
        .orderBy(desc("largest"), "width")
        .first()
    )
    if dominant is None:
        return np.ones((1, 1))
    n_pivots = max(
        min(dominant.largest // 16, 12 * math.isqrt(dominant.largest)), _MIN_PIVOTS
    )
    n_pivots = min(n_pivots, max_pivots, max(_MAX_PIVOT_VALUES // dominant.width, 1))
    keys = (
        classes.where(size("embedding") == dominant.width)
        .select("class_key")
        .orderBy("class_key")
        .limit(n_pivots)
    )
    sample = (
        classes.join(broadcast(keys), "class_key")
        .select("class_key", "embedding")
        .toArrow()
    )
    return to_unit_vectors(sample.sort_by("class_key")["embedding"])


def _with_nearest_pivots(
    classes: DataFrame, pivots: Pivots, threshold: float
) -> DataFrame:
    """Add each vector's ``nearest`` pivots and its label-scoped ``core`` id, which is null if it is in no core."""
    broadcast_pivots = classes.sparkSession.sparkContext.broadcast(vars(pivots))
    dim = pivots.centres.shape[1]
    chunk_size = max(MATRIX_CELLS // max(*pivots.centres.shape), 1)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Pivots(**broadcast_pivots.value)
        axes = index.axes()
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                same_dim = np.asarray(pc.list_value_length(chunk["embedding"])) == dim
                cores = np.full(len(chunk), -1)
                vectors = to_unit_vectors(chunk["embedding"].filter(same_dim))
                nearest, cores[same_dim] = index.describe(vectors, axes, threshold)
                nearest = to_list_array(
                    nearest.ravel().astype(np.int32),
                    lengths_to_offsets(same_dim * nearest.shape[1]),
                )
                yield chunk.append_column("nearest", nearest).append_column(
                    "core", pa.array(cores)
                )

    indexed = classes.mapInArrow(
        assign_pivots, f"{classes.schema.toDDL()}, nearest array<int>, core long"
    )
    return indexed.withColumn("core", when(col("core") >= 0, xxhash64("label", "core")))


def _build_inverted_lists(indexed: DataFrame, n_lists: int) -> DataFrame:
    """Add each vector to the inverted list (``region``) of each of its ``n_lists`` nearest pivots.

    ``marks`` holds the vector's lower-numbered lists and its core, so a pair is verified in only one list, or
    skipped if both vectors are in the same core.
    """
    pivots = when(
        size("nearest") > 0, sort_array(F.slice("nearest", 1, n_lists))
    ).otherwise(lit([_NO_PIVOT]))
    return (
        indexed.withColumn("listed", pivots)
        .select("*", posexplode("listed").alias("n_lower", "pivot"))
        .withColumn("region", xxhash64("label", size("embedding"), "pivot"))
        .withColumn("marks", F.slice("listed", 1, col("n_lower")).cast("array<long>"))
        .withColumn("marks", with_mark(col("core"), isnotnull("core")))
    )


def _split_into_tiles(df: DataFrame, list_size: int) -> DataFrame:
    """Split oversized inverted lists into tiles. No tile consists solely of members of the list's largest core."""
    largest_core = F.max(when(isnotnull("core"), struct("count", "core")))[
        "core"
    ].alias("largest_core")
    sizes = (
        df.groupBy("region", "core")
        .count()
        .groupBy("region")
        .agg(F.sum("count").alias("size"), largest_core)
    )
    oversized = broadcast_if_small(sizes.where(col("size") > list_size))
    if oversized.isEmpty():
        return df.select(*_ENTRY_COLUMNS)
    is_core = coalesce(col("core") == col("largest_core"), lit(False))
    _, tiles = split_into_tiles(
        df.join(oversized, "region").withColumn("is_core", is_core), lit(1), list_size
    )
    return (
        df.join(oversized, "region", "left_anti")
        .select(*_ENTRY_COLUMNS)
        .union(tiles.select(*_ENTRY_COLUMNS))
    )


def _verified(postings: DataFrame, threshold: float, min_shared: int) -> DataFrame:
    """Verify the candidate pairs in each inverted list and return the links as ``LINKS_SCHEMA`` rows."""

    def verify_candidates(entries: pa.Table) -> pa.Table:
        nearest = Sets.of(entries["nearest"])
        is_candidate = np.triu(
            nearest.overlaps() >= min(min_shared, nearest.sizes[0]), 1
        )
        vectors = to_unit_vectors(entries["embedding"])
        is_match = is_candidate & (vectors @ vectors.T >= threshold)
        matched = np.flatnonzero(is_match.any(axis=0) | is_match.any(axis=1))
        if not len(matched):
            return summarize_links(entries, matched, matched)
        should_emit = Sets.of(entries["marks"])[matched].overlaps() == 0
        return summarize_links(
            entries,
            *matched[np.argwhere(is_match[np.ix_(matched, matched)] & should_emit)].T,
        )

    return postings.groupBy("region", "label").applyInArrow(
        verify_candidates, LINKS_SCHEMA
    )


def _core_links(indexed: DataFrame) -> DataFrame:
    """Link all members of each core without pairwise comparison, returning ``LINKS_SCHEMA`` rows."""
    members = indexed.select("class_key", "node", "copies", "core").dropna()
    totals = members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return (
        lookup_join(members, totals, ["core"])
        .select("class_key", "node", "root", n_links)
        .where("n_links > 0")
    )
