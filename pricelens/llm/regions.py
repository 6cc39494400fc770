"""Shared utilities for similarity joins: bounded-size regions in which each pair is evaluated exactly once.

A join replicates its rows across regions. Each replica has a list of ``marks``. Two replicas that share a mark
are not compared, because the pair also occurs in the region that the mark identifies.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from pricelens.llm.arrays import flatten_list_array, lengths_to_offsets, concat_ranges
from pricelens.llm.frames import broadcast_if_small
from pricelens.operators.graphs import connected_components
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

# A region's output per linked member: the minimum node of its local component, and its neighbours' total ``copies``.
LINKS_SCHEMA = "class_key long, node long, root long, n_links long"
_MATRIX_CELLS = 1 << 22
# A core member explodes into one row per subset of its marks. Members with more marks are compared pairwise instead.
_MAX_CORE_MARKS = 6


class Sets:
    """A collection of integer sets stored contiguously in a flat array."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        self.elements, self.sizes = elements, sizes

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Sets":
        """Build sets from an Arrow list column. Each list must be free of duplicates."""
        return cls(*flatten_list_array(column))

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, indices: np.ndarray) -> "Sets":
        return Sets(
            self.elements[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def overlaps(self) -> np.ndarray:
        """Compute pairwise intersection sizes as a product of incidence matrices over the shared elements."""
        _, columns, counts = np.unique(
            self.elements, return_inverse=True, return_counts=True
        )
        is_shared = counts[columns] > 1
        rows = self.owners()[is_shared]
        columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
        n_columns = columns.max(initial=-1) + 1
        block_width = max(_MATRIX_CELLS // len(self), 1)
        overlaps = np.zeros((len(self), len(self)), np.int64)
        for start in range(0, n_columns, block_width):
            in_block = (columns >= start) & (columns < start + block_width)
            incidence = np.zeros(
                (len(self), min(block_width, n_columns - start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps


def with_mark(mark: Column, condition: Column) -> Column:
    """Return ``marks`` with ``mark`` appended where the condition is true."""
    return when(condition, array_append("marks", mark)).otherwise(col("marks"))


def with_sample_features(
    members: DataFrame,
    column: str,
    sample_size: int,
    feature_fn: Callable,
    feature_schema: str,
) -> DataFrame:
    """Add the columns that ``feature_fn`` computes from a batch of members and a sample of their region's ``column``.

    Each region is processed in ``n_strips`` hash buckets (strips), all of which receive the same sample.
    """

    def salted_hash(salt: str) -> Column:
        return xxhash64("region", "class_key", lit(salt))

    def add_features(strip: pa.Table, sample: pa.Table) -> pa.Table:
        for name, values in feature_fn(
            strip[column], sample.sort_by("lot")["drawn"]
        ).items():
            strip = strip.append_column(name, pa.array(values))
        return strip

    samples = (
        members.groupBy(
            col("region").alias("of"),
            pmod(salted_hash("lot"), lit(sample_size)).alias("lot"),
        )
        .agg(
            min_by(column, salted_hash("sample")).alias("drawn"),
            F.max("n_strips").alias("n_strips"),
        )
        .select(
            "of",
            "lot",
            "drawn",
            explode(sequence(lit(0), col("n_strips") - 1)).alias("for_strip"),
        )
    )
    strips = members.withColumn("strip", pmod(salted_hash("strip"), col("n_strips")))
    cogrouped = strips.groupBy("region", "strip").cogroup(
        samples.groupBy("of", "for_strip")
    )
    return cogrouped.applyInArrow(
        add_features, ", ".join([*map(" ".join, strips.dtypes), feature_schema])
    ).drop("strip")


def resolve_dense_regions(
    members: DataFrame,
    row_weight: Column,
    region_size: int,
    is_remote: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply an exact fallback to oversized regions whose members are too similar for any pivot to separate.

    By the triangle inequality, members within half the join distance of a common centre (``is_central``) are all
    linked, so this core needs no comparisons. For the remaining pairs, the region is hashed into strips, and each
    pair of strips becomes a new ``region`` unless both belong to the core. Members more than 1.5 join distances
    from the centre (``is_remote``) cannot match a core member and are never paired with the core.

    Returns the links within the cores (``LINKS_SCHEMA``) and the members of the new regions.
    """
    is_core = col("is_central") & (size("marks") <= _MAX_CORE_MARKS)
    core, tiles = split_into_tiles(
        members.withColumn("is_core", is_core), row_weight, region_size, is_remote
    )
    return _core_links(core), tiles


def split_into_tiles(
    members: DataFrame,
    row_weight: Column,
    region_size: int,
    is_remote: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each region's core (``is_core``) with its ``root``, and tiles that cover all other pairs exactly once.

    Remote members are never paired with the core. Strips are numbered remote first, then other non-core, then core.
    """
    is_remote = lit(is_remote)
    n_remote = col("n_remote_strips")
    is_core = col("is_core")
    n_outer = col("n_outer_strips")
    n_core = col("n_core_strips")

    def count_strips(condition: Column) -> Column:
        return ceil(2 * F.sum(when(condition, row_weight).otherwise(0)) / region_size)

    layout = members.groupBy("region").agg(
        count_strips(is_remote).alias("n_remote_strips"),
        (count_strips(is_remote) + count_strips(~is_core & ~is_remote)).alias(
            "n_outer_strips"
        ),
        count_strips(is_core).alias("n_core_strips"),
        F.min(when(is_core, col("node"))).alias("root"),
    )
    members = members.join(broadcast_if_small(layout), "region")

    member_hash = xxhash64("class_key", "region")
    other_strip = col("other_strip")
    strip = (
        when(is_core, n_outer + pmod(member_hash, n_core))
        .when(is_remote, pmod(member_hash, n_remote))
        .otherwise(n_remote + pmod(member_hash, n_outer - n_remote))
    )
    min_other_strip = when(is_core, n_remote).otherwise(0)
    max_other_strip = when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    tiles = (
        members.where(min_other_strip <= max_other_strip)
        .withColumn("other_strip", explode(sequence(min_other_strip, max_other_strip)))
        .withColumn(
            "marks",
            with_mark(xxhash64("region", strip, lit("strip")), strip != other_strip),
        )
        .withColumn(
            "region",
            xxhash64("region", least(strip, other_strip), greatest(strip, other_strip)),
        )
    )
    return members.where(is_core), tiles


def _core_links(core: DataFrame) -> DataFrame:
    """Count each core member's links to members that share none of its marks, using inclusion-exclusion."""
    mark_subset = sort_array(
        F.filter("marks", lambda _, index: getbit("choice", index) == 1)
    )
    bitmasks = sequence(lit(0), expr("shiftleft(1, size(marks))") - 1)
    subsets = core.withColumn("choice", explode(bitmasks)).select(
        "class_key",
        "node",
        "root",
        "copies",
        xxhash64("region", mark_subset).alias("subset"),
        (1 - 2 * (bit_count("choice") % 2)).alias("sign"),
        when(size("marks") == 0, col("copies")).otherwise(0).alias("itself"),
    )
    totals = subsets.groupBy("subset").agg(F.sum("copies").alias("total"))
    n_links = F.sum(col("sign") * col("total") - col("itself")).alias("n_links")
    return (
        skew_join(subsets, totals, ["subset"])
        .groupBy("class_key", "node", "root")
        .agg(n_links)
    )


def summarize_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate links between members (``class_key``, ``node``, ``copies``) into ``LINKS_SCHEMA`` rows.

    ``left`` and ``right`` are row indices. The output has at most one row per member, however many pairs are linked.
    """
    nodes = np.asarray(members["node"])
    copies = np.asarray(members["copies"])
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    sort_indices = np.argsort(nodes)
    labels = np.argsort(sort_indices)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[sort_indices[labels]]
    summary = {
        "class_key": members["class_key"],
        "node": nodes,
        "root": nodes[sort_indices[labels]],
        "n_links": n_links,
    }
    return pa.table(summary).filter(n_links > 0)


def link_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per class of identical rows (``class_key``, ``node``, ``copies``)."""
    links = materialize(links)
    totals = links.groupBy("class_key").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        classes.join(totals, "class_key", "left"), links.select("node", "root")
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return components.select(
        "class_key", n_links.alias("n_links"), col("component").alias("component_id")
    )
