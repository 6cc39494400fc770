"""An exact similarity join of documents in the metric space of the Jaccard distance.

Each region is partitioned by pivot: a member's home cell is the Voronoi cell of its nearest pivot. By the triangle
inequality, a member can have a match in another cell only if that cell's pivot is at most twice the join distance
further away than its own, so it is replicated only to such cells. Cells are split recursively, by Spark while they
are too large for one task and then within the task, until they are small enough for pairwise comparison. See
Jacox and Samet, "Metric Space Similarity Joins" (2008). The initial regions come from :mod:`.shingles`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricelens.llm import shingles
from pricelens.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from pricelens.llm.frames import ROW_BYTES, broadcast_if_small
from pricelens.llm.regions import (
    LINKS_SCHEMA,
    Sets,
    link_classes,
    summarize_links,
    resolve_dense_regions,
    with_mark,
    with_sample_features,
)
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

_MEMBER_COLUMNS = ("region", "class_key", "node", "copies", "marks", "shingles")
# When sizing a region, a long document counts as one member per this many shingles.
_SHINGLES_PER_MEMBER = 1000
# A region is split only if at most this fraction of its pairs would remain to be compared.
_MAX_SPLIT_COST_RATIO = 0.8
# Tolerance on triangle inequality bounds, larger than any floating-point rounding error.
_EPSILON = 1e-9


def _distances(sets: Sets, pivot: np.ndarray) -> np.ndarray:
    """Return the Jaccard distance from each set to ``pivot``, which must be sorted and non-empty."""
    is_shared = (
        pivot.take(np.searchsorted(pivot, sets.elements), mode="clip") == sets.elements
    )
    intersection = segment_sums(is_shared, sets.sizes, np.int64)
    return 1 - intersection / (sets.sizes + len(pivot) - intersection)


@dataclass(frozen=True)
class _JaccardSpace:
    """Pivot-based partitioning and pair matching for a given Jaccard similarity threshold."""

    threshold: Fraction
    n_pivots: int
    leaf_size: int

    def cells(self, sets: Sets, pivots: Sets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's home cell and a cell membership matrix. Sets are replicated only to lower-index cells."""
        pivot_arrays = np.split(pivots.elements, lengths_to_offsets(pivots.sizes)[1:-1])
        distances = np.stack(
            [_distances(sets, pivot) for pivot in pivot_arrays], axis=1
        )
        home = distances.argmin(axis=1)
        max_distance = (
            distances.min(axis=1, keepdims=True)
            + 2 * float(1 - self.threshold)
            + _EPSILON
        )
        return home, (distances <= max_distance) & (
            np.arange(len(pivots)) <= home[:, None]
        )

    def locate(self, members: pa.ChunkedArray, sampled_pivots: pa.ChunkedArray) -> dict:
        """Assign members to cells, and flag those close to or far from the pivots' majority-vote centroid."""
        sets = Sets.of(members)
        pivots = Sets.of(sampled_pivots)
        home, in_cell = self.cells(sets, pivots)
        elements, votes = np.unique(pivots.elements, return_counts=True)
        centroid_dist = _distances(sets, elements[2 * votes > votes.max()])
        radius = float(1 - self.threshold)
        is_central = centroid_dist < radius / 2 - _EPSILON
        is_remote = centroid_dist > 1.5 * radius + _EPSILON
        cells = to_list_array(
            np.nonzero(in_cell)[1], lengths_to_offsets(in_cell.sum(axis=1))
        )
        return {
            "home": home,
            "cells": cells,
            "is_central": is_central,
            "is_remote": is_remote,
        }

    def links(self, sets: Sets, is_candidate: np.ndarray) -> Iterator[np.ndarray]:
        """Yield index pairs that meet the threshold, among those allowed by the symmetric ``is_candidate`` mask."""
        stack = [(np.arange(len(sets)), is_candidate)]
        while stack:
            members, is_candidate = stack.pop()
            subset = sets[members]
            if len(members) > self.leaf_size:
                home, in_cell = self.cells(
                    subset,
                    subset[np.argsort(shingles.fingerprints(subset))[: self.n_pivots]],
                )
                if (in_cell.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_COST_RATIO * len(
                    members
                ) ** 2:
                    for cell, indices in enumerate(map(np.flatnonzero, in_cell.T)):
                        is_home = home[indices] == cell
                        cell_candidates = is_candidate[np.ix_(indices, indices)] & (
                            is_home[:, None] | is_home
                        )
                        stack += (
                            [(members[indices], cell_candidates)]
                            if cell_candidates.any()
                            else []
                        )
                    continue
            intersection = subset.overlaps()
            union = subset.sizes[:, None] + subset.sizes - intersection
            is_similar = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            yield members[np.argwhere(np.triu(is_similar & is_candidate, 1))]


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    n_pivots: int = 8,
    region_size: int = 1000,
    leaf_size: int = 8,
) -> DataFrame:
    """Link all documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. Shingles and sets are identified by
    64-bit hashes; barring collisions, the join is exact. The keyword-only arguments affect only partitioning.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked to it)
    and ``component_id`` (the lowest id in its connected component). A text shorter than one shingle forms a single
    shingle. Null or wordless texts have no shingles and are never linked; nor are rows with a null id. Duplicate
    rows link to each other, and linked rows with the same id belong to the same component. Extra columns are
    ignored, texts are never truncated, and an empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or min(n_pivots, region_size) < 2:
        raise ValueError(
            "shingles need a word, the threshold lies in (0, 1], and regions need two pivots and members"
        )
    space = _JaccardSpace(
        Fraction(threshold).limit_denominator(1_000_000), n_pivots, leaf_size
    )
    texts = documents.select(col("doc_id").cast("long"), "text")
    common = shingles.common_shingles(texts, shingle_words)
    set_stats = materialize(
        shingles.describe_sets(texts, shingle_words, space.threshold, common)
    )

    # Deduplicate identical sets into equivalence classes, so a group of duplicates costs no more than one document.
    can_link = isnotnull("doc_id") & (col("n_shingles") > 0)
    classes = materialize(
        set_stats.where(can_link)
        .groupBy("class_key", "n_shingles", "n_common", "common_pivots")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    candidates = shingles.assign_initial_pivots(
        texts, classes, shingle_words, space.threshold, common
    )
    links = _links(
        _assign_initial_regions(texts, candidates, shingle_words), space, region_size
    )
    linked_classes = link_classes(classes.select("class_key", "node", "copies"), links)

    rows = set_stats.select(
        "doc_id", "n_shingles", when(can_link, col("class_key")).alias("class_key")
    )
    return skew_join(rows, linked_classes, ["class_key"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each :func:`jaccard_join` component, preserving all columns.

    Unlinked rows are kept. If several linked rows share the lowest id, one row is kept per distinct text.
    """
    by_id = (
        jaccard_join(documents, shingle_words, threshold)
        .where("n_links > 0")
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("is_first"),
            count("*").alias("n_rows"),
        )
    )
    duplicate_ids = broadcast_if_small(by_id.where("not is_first or n_rows > 1"))
    rows = documents.select("doc_id", struct("*").alias("row"))
    tied_rows = rows.join(duplicate_ids.where("is_first"), "doc_id", "left_semi")
    deduped = tied_rows.groupBy("doc_id", xxhash64("row.text")).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _assign_initial_regions(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Replicate each candidate class to the region of each of its pivots, recording its lower pivots in ``marks``."""
    representatives = candidates.select(
        col("node").alias("doc_id"), "class_key", "copies", "pivots"
    )
    representatives = broadcast_if_small(
        representatives, ROW_BYTES + 8 * size("pivots")
    )
    return (
        shingles.with_shingles(texts.join(representatives, "doc_id"), shingle_words)
        .where("fingerprint = class_key")
        .dropDuplicates(["class_key"])
        .select(
            "*",
            col("doc_id").alias("node"),
            posexplode("pivots").alias("n_lower", "region"),
        )
        .withColumn("marks", F.slice("pivots", 1, col("n_lower")))
        .select(*_MEMBER_COLUMNS)
    )


def _links(members: DataFrame, space: _JaccardSpace, region_size: int) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for all regions, iteratively splitting those too large for a single task."""
    member_weight = least(
        ceil(size("shingles") / _SHINGLES_PER_MEMBER), lit(region_size // 2)
    )
    leaf_regions, dense_links = [], []
    while True:
        members = materialize(members)
        sizes = members.groupBy("region").agg(
            count("*").alias("n_members"),
            ceil(2 * F.sum(member_weight) / region_size).alias("n_strips"),
        )
        oversized = broadcast_if_small(sizes.where("n_strips > 2"))
        leaf_regions.append(members.join(oversized, "region", "left_anti"))
        if oversized.isEmpty():
            break

        cell_schema = (
            "home long, cells array<long>, is_central boolean, is_remote boolean"
        )
        to_split = members.join(oversized, "region")
        assigned = materialize(
            with_sample_features(
                to_split, "shingles", space.n_pivots, space.locate, cell_schema
            )
        )
        cell_groups = assigned.select("region", "n_members", explode("cells")).groupBy(
            "region", "n_members", "col"
        )
        cost_ratio = F.sum(F.pow(col("count") / col("n_members"), 2)).alias(
            "pairs_left"
        )
        split_costs = cell_groups.count().groupBy("region").agg(cost_ratio)
        splittable = broadcast_if_small(
            split_costs.where(col("pairs_left") <= _MAX_SPLIT_COST_RATIO)
        )
        dense_regions = assigned.join(splittable, "region", "left_anti")
        core_links, tiles = resolve_dense_regions(
            dense_regions, member_weight, region_size, col("is_remote")
        )
        dense_links.append(core_links)
        leaf_regions.append(tiles.select(*_MEMBER_COLUMNS))
        if splittable.isEmpty():
            break

        members = (
            assigned.join(splittable, "region", "left_semi")
            .withColumn("cell", explode("cells"))
            .withColumn(
                "marks",
                with_mark(
                    xxhash64("region", lit("window")), col("cell") != col("home")
                ),
            )
            .withColumn("region", xxhash64("region", "cell"))
            .select(*_MEMBER_COLUMNS)
        )
    return reduce(
        DataFrame.unionByName,
        dense_links,
        _join_regions(reduce(DataFrame.unionByName, leaf_regions), space),
    )


def _join_regions(members: DataFrame, space: _JaccardSpace) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        is_candidate = Sets.of(region["marks"]).overlaps() == 0
        np.fill_diagonal(is_candidate, False)
        pairs = np.concatenate(
            [
                np.zeros((0, 2), np.int64),
                *space.links(Sets.of(region["shingles"]), is_candidate),
            ]
        )
        return summarize_links(region, *pairs.T)

    return members.groupBy("region").applyInArrow(join_region, LINKS_SCHEMA)
