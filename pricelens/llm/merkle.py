"""A Merkle manifest: a root digest for a whole dataset, plus a compact inclusion proof for each row.

Each tree level is a table of indexed nodes. Sibling digests are fetched with a self equi-join on computed sibling
indices, and the first node of each sibling group produces the parent. The number of rows per join key is bounded,
regardless of group size.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from pricelens.llm.frames import with_positions
from pricelens.operators.joins import find_hot_keys, skew_join
from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import materialize, create_scratch_folder
from pricelens.sources.sinks import write_table

_NODE_KEYS = ["tree", "index"]
_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"
# Proofs are built in bands of levels, where each subtree has roughly this many bottom-level nodes. This needs few
# joins, and the long upper part of a proof is shuffled for only a few nodes.
_BAND_WIDTH = 64
# Sidecar file with the parameters used to build the published entries. Parquet readers ignore it.
_LAYOUT_FILE = "_layout.json"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof. Each step holds the siblings ``before`` and ``after`` the node."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Forest:
    """A set of Merkle trees over indexed nodes, all with the same fan-out.

    Attributes:
        bands: the bottom nodes of each band of levels with their partial ``proof`` for that band, leaves first.
        span: the number of nodes in one band under a single node of the next band.
        roots: the root ``digest`` of each ``tree``.
    """

    bands: list[DataFrame]
    span: int
    roots: DataFrame

    @classmethod
    def over(cls, leaves: DataFrame, fan_out: int) -> "Forest":
        """Build trees from materialized leaves with ``tree``, zero-based ``index``, tree ``width`` and ``digest``."""
        spark = leaves.sparkSession
        max_width = leaves.agg(F.max("width")).first()[0] or 0
        if max_width <= 1:
            return cls([], 1, leaves.select("tree", "digest"))
        nodes, height, folder = leaves, 0, create_scratch_folder(spark)
        while fan_out**height < max_width:
            level = write_table(
                _with_siblings(nodes.where("width > 1"), fan_out),
                f"{folder}/level={height}",
            )
            nodes, height = _build_parent_level(level, fan_out), height + 1
        levels = spark.read.schema(f"{level.schema.toDDL()}, level int").parquet(folder)
        roots = leaves.where("width = 1").unionByName(
            _build_parent_level(levels.where(col("width") <= fan_out), fan_out)
        )
        depth = max(round(math.log(_BAND_WIDTH, fan_out)), 1)
        proofs = materialize(_band_proofs(levels, fan_out, depth))
        bands = [
            proofs.where(col("band") == band).drop("band")
            for band in range(math.ceil(height / depth))
        ]
        return cls(bands, fan_out**depth, roots.select("tree", "digest"))

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add a binary-encoded leaf-to-root ``proof`` to each leaf, identified by ``tree`` and ``index``."""
        leaves = leaves.withColumn("proof", array().cast(_PROOF_SCHEMA))
        if not self.bands:
            return leaves
        bands = [_concat_proofs(leaves, self.bands[0], 1), *self.bands[1:]]
        return reduce(
            lambda upper, lower: _concat_proofs(lower, upper, self.span),
            reversed(bands),
        )


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, using one self-join per slot offset."""
    index = col("index")
    slot = col("index") % fan_out
    joined, before, after = nodes, [], []
    for offset in range(1, fan_out):
        # Index of the node ``offset`` slots to the left of this one, wrapping around within the sibling group.
        join_index = (
            index.bitwiseXOR(1)
            if fan_out == 2
            else index - slot + pmod(slot - offset, lit(fan_out))
        )
        shifted = nodes.select(
            "tree", join_index.alias("index"), col("digest").alias(f"sibling_{offset}")
        )
        joined = joined.join(shifted, _NODE_KEYS, "left")
        before.append(when(slot + offset >= fan_out, col(f"sibling_{offset}")))
        after.append(when(slot + offset < fan_out, col(f"sibling_{offset}")))
    sibling_columns = concat_ws("", *before).alias("before"), concat_ws(
        "", *after
    ).alias("after")
    return joined.select(*nodes.columns, *sibling_columns)


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    """Build the parent level from the first node of each sibling group."""
    return level.where(col("index") % fan_out == 0).select(
        "tree",
        expr(f"index div {fan_out}").alias("index"),
        expr(f"(width + {fan_out - 1}) div {fan_out}").alias("width"),
        sha2(concat("digest", "after"), 256).alias("digest"),
    )


def _band_proofs(levels: DataFrame, fan_out: int, depth: int) -> DataFrame:
    """Build proofs per band of ``depth`` levels by copying each node's siblings to its bottom-level descendants."""
    n_descendants = lit([fan_out**level for level in range(depth)])[
        col("level") % depth
    ]
    first_index = col("first")
    step = struct(*(unhex(side).alias(side) for side in ("before", "after"))).alias(
        "step"
    )
    subtree_keys = ["band", "tree", "subtree"]
    return (
        levels.select(
            "tree", "level", step, (col("index") * n_descendants).alias("first")
        )
        .withColumns(
            {
                "band": expr(f"level div {depth}"),
                "subtree": expr(f"first div {fan_out**depth}"),
            }
        )
        .repartition(*subtree_keys)
        .withColumn(
            "index", explode(sequence(first_index, first_index + n_descendants - 1))
        )
        .groupBy(*subtree_keys, "index")
        .agg(sort_array(collect_list(struct("level", "step")))["step"].alias("proof"))
        .drop("subtree")
    )


def _concat_proofs(lower: DataFrame, upper: DataFrame, span: int) -> DataFrame:
    """Extend each ``lower`` node's proof with that of its ``upper`` ancestor, which covers ``span`` lower nodes."""
    ancestors = upper.select(
        "tree", col("index").alias("ancestor"), col("proof").alias("onward")
    )
    joined = lower.withColumn("ancestor", expr(f"index div {span}")).join(
        ancestors, ["tree", "ancestor"], "left"
    )
    combined_proof = concat("proof", coalesce("onward", array().cast(_PROOF_SCHEMA)))
    return joined.withColumn("proof", combined_proof).select(lower.columns)


class Manifest:
    """The Merkle tree of a table: one subtree per ``group``, and a top-level tree over the subroots.

    Each leaf is the :func:`leaf_digest` of a row's ``fields``. Leaves are sorted by ``key`` and subroots by ``group``,
    both ascending. Each parent is the SHA-256 of the concatenated hex digests of ``fan_out`` consecutive nodes (the
    last parent may have fewer). Hashing stops when one node remains, so a single leaf is its own subroot and a
    single subroot is the root.

    Both sorts put nulls first and compare strings bytewise. Ties on the key are broken by leaf digest, and duplicate
    rows each get a leaf, so the root is independent of row order and partitioning. Null and empty values produce
    different leaves, strings are never truncated, and other columns are ignored.

    Attributes:
        root: the digest of the whole table, or None if the table is empty.
    """

    def __init__(
        self,
        rows: DataFrame,
        fields: Sequence[str],
        key: str,
        group: str,
        fan_out: int = 2,
    ) -> None:
        if fan_out < 2:
            raise ValueError("a node has room for two children or more")
        self._layout = {
            "fields": list(fields),
            "key": key,
            "group": group,
            "fan_out": fan_out,
        }
        self._group = col(group).alias("group")
        self._key = col(key).alias("key")
        self._leaf = leaf_digest(fields).alias("leaf")
        sort_keys = materialize(rows.select(self._place().alias("place")))
        ranked = with_positions(sort_keys, "place").select("place.*", "position")
        # Use the position of each group's first leaf as its tree id.
        trees = ranked.groupBy("group").agg(
            F.min("position").alias("tree"), F.count("*").alias("width")
        )
        self._leaves = materialize(
            skew_join(ranked, materialize(trees), ["group"], nulls_match=True)
            .withColumn("index", col("position") - col("tree"))
            .drop("position")
        )
        self._forest = Forest.over(
            self._leaves.select(*_NODE_KEYS, "width", col("leaf").alias("digest")),
            fan_out,
        )

        subroots = materialize(self._forest.roots.withColumnRenamed("tree", "subtree"))
        top_tree_columns = {
            "tree": lit(0),
            "index": col("position") - 1,
            "width": lit(subroots.count()).cast("long"),
        }
        subroots = materialize(
            with_positions(subroots, "subtree").withColumns(top_tree_columns)
        )
        top_tree = Forest.over(subroots.select(*_NODE_KEYS, "width", "digest"), fan_out)
        self.root = next((row.digest for row in top_tree.roots.collect()), None)
        self._subroots = materialize(
            top_tree.with_proofs(subroots)
            .select("subtree", "digest", "proof")
            .toDF("tree", "subroot", "onward")
        )

    def entries(self) -> DataFrame:
        """Return one row per leaf to publish: ``key``, ``group``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A row can be verified from its proof using only :func:`leaf_digest` and :func:`compute_root_from_proof`.
        """
        return self._proved(self._leaves)

    def publish(self, path: str) -> None:
        """Write the :meth:`entries` to a new folder that :class:`PublishedManifest` can load."""
        self.entries().write.parquet(path)
        FileSystemPath(self._leaves.sparkSession, f"{path}/{_LAYOUT_FILE}").write_text(
            json.dumps(self._layout)
        )

    def differences(self, rows: DataFrame) -> DataFrame:
        """Return each ``key`` where ``rows`` differs from the manifest, with ``n_lost`` and ``n_added`` row counts.

        ``change`` is ``lost``, ``added``, or ``changed`` if both apply. Duplicate rows are counted individually, and
        null is treated as a regular key. The result is empty if and only if ``rows`` has the same root.
        """
        expected = self._leaves.select("group", "key", "leaf", lit(-1).alias("surplus"))
        actual = rows.select(self._group, self._key, self._leaf, lit(1))
        delta = col("surplus")
        net_counts = (
            expected.union(actual)
            .groupBy("group", "key", "leaf")
            .agg(F.sum(delta).alias("surplus"))
        )
        n_lost, n_added = (F.sum(greatest(count, lit(0))) for count in (-delta, delta))
        change = (
            when(n_added == 0, "lost")
            .when(n_lost == 0, "added")
            .otherwise("changed")
            .alias("change")
        )
        return (
            net_counts.where(delta != 0)
            .groupBy("key")
            .agg(change, n_lost.alias("n_lost"), n_added.alias("n_added"))
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify a copy of the table, returning the :meth:`entries` with ``folded_root`` and ``verified`` added.

        ``folded_root`` is recomputed from the entry's proof and the leaf of the row with the same key in ``rows``.
        If several rows match, an unchanged row is preferred, then the one with the lowest leaf digest. If none match,
        ``folded_root`` is null. This detects modified and missing rows; :meth:`differences` also detects added rows.
        """
        actual = materialize(rows.select(self._key, self._leaf).distinct())
        hot_keys = find_hot_keys(self._leaves, ["key"])
        min_leaves = actual.groupBy("key").agg(F.min("leaf").alias("lowest_leaf"))
        leaf_lookup = actual.withColumn("same_leaf", col("leaf"))
        # A (key, leaf) pair can only be skewed if its key is, so skip skew detection when there are no hot keys.
        joined = skew_join(
            self._leaves,
            leaf_lookup,
            ["key", "leaf"],
            "left",
            True,
            hot=None if hot_keys else {},
        )
        joined = skew_join(
            joined, min_leaves, ["key"], "left", nulls_match=True, hot=hot_keys
        )
        actual_leaf = coalesce("same_leaf", "lowest_leaf").alias("shown_leaf")
        computed_root = explode(array(compute_root_from_proof("shown_leaf", "proof")))
        return (
            self._proved(
                materialize(joined.select(*self._leaves.columns, actual_leaf)),
                "shown_leaf",
            )
            # Without the explode, Spark would recompute the root for every reference to this column.
            .withColumn("folded_root", computed_root)
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("shown_leaf")
        )

    def _place(self) -> Column:
        """Return the sort key for an input row: a struct of ``group``, ``key`` and ``leaf``."""
        return struct(self._group, self._key, self._leaf)

    def _proved(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        def hex_encode(step: Column) -> Column:
            return struct(
                *(
                    F.lower(F.hex(step[side])).alias(side)
                    for side in ("before", "after")
                )
            )

        leaf_proofs = self._forest.with_proofs(
            leaves.select(*_NODE_KEYS, "key", "group", "leaf", *extra_columns)
        )
        return skew_join(
            leaf_proofs,
            self._subroots,
            ["tree"],
            hot=find_hot_keys(self._leaves, ["tree"]),
        ).select(
            "key",
            "group",
            "leaf",
            "subroot",
            lit(self.root).cast("string").alias("root"),
            transform(concat("proof", "onward"), hex_encode).alias("proof"),
            *extra_columns,
        )


class PublishedManifest(Manifest):
    """A manifest loaded from :meth:`Manifest.publish` output, for verifying a copy without the original table.

    Only ``root`` needs to be trusted, not the folder. The tree is rebuilt from the published leaves and rejected if
    its root does not match, which happens if any leaf was modified, added or removed.
    """

    def __init__(self, spark: SparkSession, path: str, root: str | None) -> None:
        layout = json.loads(FileSystemPath(spark, f"{path}/{_LAYOUT_FILE}").read_text())
        super().__init__(spark.read.parquet(path), **layout)
        if self.root != root:
            raise ValueError(
                f"the entries in {path} have the root {self.root}, not {root}"
            )

    def _place(self) -> Column:
        return struct("group", "key", "leaf")
