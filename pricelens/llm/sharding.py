"""Partition rows into equal-size shards with similar metadata, using the leaves of a k-d tree.

Each dimension is quantized into 4,096 cells. A row's sort key along a dimension has four digits: its cell,
a group hash and two row hashes. Weighted medians are computed digit by digit from histograms that are
aggregated map-side, so a heavily skewed value adds no cost and its rows can still be split across shards.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    floor,
    format_string,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pricelens.llm.frames import with_salt
from pricelens.sources.scratch import materialize

# The tree is held in driver memory, with one entry per shard.
MAX_SHARDS = 1 << 20
_CELLS = 4096
_DIGITS = 4
# Number of hash buckets per shard. Rows are numbered independently within each bucket.
_NUMBERING_PARTS = 256


@dataclass
class _Split:
    """The split of a node covering ``n_shards`` shards. Rows with a sort key below ``place`` go to the left child."""

    n_shards: int
    dimension: int = 0
    place: int = 0
    # Remaining bytes needed for the left child to reach its target size.
    wanted: float = 0.0


def assign_kd_shards(
    df: DataFrame,
    dimensions: Sequence[str | Column],
    size: str | Column,
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    row_id: str = "doc_id",
    group: str | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a consecutive row index within each shard.

    Each node is split along its widest dimension, at the median weighted by ``size``, until the leaves
    reach ``target_bytes`` or there are ``n_shards`` of them. A node with an odd number of leaves is split
    in proportion to its children's leaf counts. Widths are relative to the whole table; non-numeric
    dimensions are ordered by a hash of their values.

    Args:
        group: column used to co-locate rows. Rows with the same group and metadata stay together unless
            a split would then miss its target by more than ``tolerance``, a fraction of one shard's size.

    Null and non-finite values map to the low end of a dimension, and a null size counts as 0. Duplicate rows
    get distinct slots and share a shard, unless there are so many that they are split like a large group.
    Some shards stay empty if there are few rows or if rows are larger than a shard.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either n_shards or target_bytes"
        )
    points_with_rows = _to_points(df, dimensions, size, row_id, group)
    materialized = materialize(points_with_rows.drop("row"))
    axes = [col("point")[axis] for axis in range(len(dimensions))]
    total_bytes, *bounds = materialized.agg(
        F.sum("size"), *(array(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    n_shards = (
        max(1, math.ceil((total_bytes or 0) / target_bytes))
        if n_shards is None
        else n_shards
    )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")

    # A node's ID is the index of its first shard.
    cells = array(*(_cell_index(axis, *bound) for axis, bound in zip(axes, bounds)))
    points, levels, nodes = materialized.withColumn("cells", cells), [], {0: n_shards}
    while nodes := {node: n for node, n in nodes.items() if n > 1}:
        levels.append(
            _find_splits(
                _with_node(points, levels),
                nodes,
                tolerance * (total_bytes or 0) / n_shards,
            )
        )
        nodes = {}
        for node, split in levels[-1].items():
            nodes |= {
                node: split.n_shards // 2,
                node + split.n_shards // 2: split.n_shards - split.n_shards // 2,
            }
    sharded = _numbered(
        _with_node(points_with_rows.withColumn("cells", cells), levels),
        _with_node(points, levels),
    )
    other_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(*other_columns, col("node").alias("shard"), "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_kd_shards` to a new directory as Parquet and return the manifest.

    Output is partitioned by ``shard`` and sorted by ``slot``. A shard too large for one task is split into files
    with consecutive slots, and an empty shard produces no file. ``_manifest`` is written last and serves as a
    completion marker. It has one row per file: ``shard``, ``file`` (relative to ``output_dir``), ``first_slot``,
    ``n_rows`` and ``file_bytes``.
    """
    spark = sharded.sparkSession
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)
    written_rows = spark.read.schema("slot long, shard int").parquet(output_dir)
    relative_path = format_string("shard=%d/%s", "shard", "_metadata.file_name").alias(
        "file"
    )
    manifest = written_rows.groupBy("shard", relative_path).agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("n_rows"),
        F.max("_metadata.file_size").alias("file_bytes"),
    )
    manifest.write.parquet(f"{output_dir}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/_manifest")


def _to_points(
    df: DataFrame,
    dimensions: Sequence[str | Column],
    size: str | Column,
    row_id: str,
    group: str | None,
) -> DataFrame:
    def to_coordinate(dimension: str | Column) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(df.select(value).schema[0].dataType, NumericType):
            return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
        return when(value.isNotNull(), xxhash64(value).cast("double"))

    salt_col = f"salt_{uuid4().hex}"
    row_hash = xxhash64(row_id, size, group or row_id, salt_col)
    hashes = (xxhash64(group or row_id), row_hash, xxhash64(row_hash))
    return with_salt(df, row_id, salt_col).select(
        struct("*").alias("row"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        array(*map(to_coordinate, dimensions)).alias("point"),
        array(*(pmod(value, lit(_CELLS)) for value in hashes)).alias("ties"),
        row_hash.alias("row_hash"),
    )


def _cell_index(axis: Column, low: float | None, high: float | None) -> Column:
    if low == high:
        return lit(0).cast("long")
    return coalesce(
        floor((axis / 2 - low / 2) / (high / 2 - low / 2) * (_CELLS - 1)), lit(0)
    )


def _lookup_by_node(values: dict[int, float], data_type: str = "bigint") -> Column:
    """Look up the value for the row's node in a literal array, returning null if there is none."""
    lookup = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(lookup)), f"array<{data_type}>"), col("node"))


def _place(dimension: Column) -> Column:
    sort_key = get("cells", dimension)
    for tiebreaker_index in range(_DIGITS - 1):
        sort_key = sort_key * _CELLS + col("ties")[tiebreaker_index]
    return sort_key


def _with_node(points: DataFrame, levels: list[dict[int, _Split]]) -> DataFrame:
    """Add each row's ``node`` by traversing the tree, which is embedded in the query plan as a single literal."""
    tree = [[None] * (max(splits, default=0) + 1) for splits in levels]
    for entries, splits in zip(tree, levels):
        for node, split in splits.items():
            entries[node] = {
                "dimension": split.dimension,
                "place": split.place,
                "right": node + split.n_shards // 2,
            }

    def descend(node: Column, level: Column) -> Column:
        split = get(level, node)
        return when(
            _place(split["dimension"]) >= split["place"], split["right"]
        ).otherwise(node)

    tree_col = from_json(
        lit(json.dumps(tree)),
        "array<array<struct<dimension: int, place: bigint, right: int>>>",
    )
    return points.withColumn("node", aggregate(tree_col, lit(0), descend))


def _find_splits(
    points: DataFrame, nodes: dict[int, int], tolerance_bytes: float
) -> dict[int, _Split]:
    """Compute splits for the non-empty nodes of one level, refining by another digit only when outside tolerance."""
    splits, pending = {}, {}
    for digit_weight in (_CELLS**power for power in reversed(range(_DIGITS))):
        histogram = (
            _next_digit_histogram(points, pending, digit_weight)
            if pending
            else _widest_dimension_histogram(points, nodes)
        )
        pending = {}
        for median in _median_digits(histogram):
            split = splits.get(median.node) or _Split(
                nodes[median.node], median.dimension
            )
            splits[median.node] = split
            split.place += median.digit * digit_weight
            split.wanted = median.wanted - median.before
            excess_bytes = median.bytes - split.wanted
            if (
                digit_weight > 1
                and min(split.wanted, excess_bytes) > tolerance_bytes
                and median.is_divisible
            ):
                pending[median.node] = split
            elif excess_bytes < split.wanted:
                split.place += digit_weight
        if not pending:
            break
    return splits


def _histogram(digits: DataFrame) -> DataFrame:
    return digits.groupBy("node", "dimension", "digit").agg(
        F.sum("size").alias("bytes"),
        (F.min("row_hash") != F.max("row_hash")).alias("is_divisible"),
    )


def _widest_dimension_histogram(points: DataFrame, nodes: dict[int, int]) -> DataFrame:
    """Sum bytes per cell along each node's widest dimension and add ``wanted``, the left child's target size."""
    left_fraction = _lookup_by_node(
        {node: n // 2 / n for node, n in nodes.items()}, "double"
    )
    cells = points.where(left_fraction.isNotNull()).select(
        "*", posexplode("cells").alias("dimension", "digit")
    )
    dimension_window = Window.partitionBy("node", "dimension")
    return (
        _histogram(cells)
        .repartition("node")
        .withColumn(
            "width",
            F.max("digit").over(dimension_window)
            - F.min("digit").over(dimension_window),
        )
        .withColumn("wanted", F.sum("bytes").over(dimension_window) * left_fraction)
        .withColumn(
            "choice",
            dense_rank().over(
                Window.partitionBy("node").orderBy(desc("width"), "dimension")
            ),
        )
        .where("choice = 1")
    )


def _next_digit_histogram(
    points: DataFrame, splits: dict[int, _Split], digit_weight: int
) -> DataFrame:
    """Sum bytes by the next digit, for rows whose sort key prefix matches their node's current split point."""
    dimension = _lookup_by_node(
        {node: split.dimension for node, split in splits.items()}, "int"
    )
    key_offset = _place(dimension) - _lookup_by_node(
        {node: split.place for node, split in splits.items()}
    )
    tied_points = points.where(key_offset.between(0, digit_weight * _CELLS - 1))
    digits = tied_points.withColumns(
        {"dimension": lit(0), "digit": floor(key_offset / digit_weight)}
    )
    return _histogram(digits).withColumn(
        "wanted",
        _lookup_by_node(
            {node: split.wanted for node, split in splits.items()}, "double"
        ),
    )


def _median_digits(histogram: DataFrame) -> list[Row]:
    """Collect the digit at which each node's cumulative bytes first reach the ``wanted`` target."""
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("digit")
    ) - col("bytes")
    return (
        histogram.withColumn("before", bytes_before)
        .where("before < wanted and wanted <= before + bytes")
        .collect()
    )


def _numbered(sharded: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``slot``: the row's index within its hash bucket, offset by the rows in the shard's preceding buckets."""
    bucket = pmod("row_hash", lit(_NUMBERING_PARTS)).alias("part")
    rows_before = F.sum("count").over(Window.partitionBy("node").orderBy("part")) - col(
        "count"
    )
    offsets = (
        points.groupBy("node", bucket)
        .count()
        .select("node", "part", rows_before.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("node", "part").orderBy("row_hash")
    )
    numbered = sharded.select("row", "node", "row_hash", bucket).withColumn(
        "number", row_number
    )
    # Use a left join: an inner join would add a null check on the node, making Spark traverse the tree again.
    return numbered.join(offsets, ["node", "part"], "left").withColumn(
        "slot", col("start") + col("number") - 1
    )
