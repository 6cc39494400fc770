from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from pricelens.llm.regions import split_into_tiles

MEMBER_SCHEMA = "region long, class_key long, node long, marks array<long>, zone string"


@pytest.mark.parametrize(("n_fringe", "n_remote"), [(7, 23), (0, 23), (7, 0)])
def test_core_pairs_only_with_fringe_and_non_core_pairs_occur_once(
    spark, n_fringe, n_remote
):
    zones = ["core"] * 60 + ["fringe"] * n_fringe + ["remote"] * n_remote
    members_df = spark.createDataFrame(
        [(1, node, node, [], zone) for node, zone in enumerate(zones)], MEMBER_SCHEMA
    )
    _, tiles_df = split_into_tiles(
        members_df.withColumn("is_core", col("zone") == "core"),
        lit(1),
        10,
        col("zone") == "remote",
    )

    members_by_tile = defaultdict(list)
    for member in sorted(tiles_df.collect(), key=lambda member: member.node):
        members_by_tile[member.region].append(member)
    pairs = (
        pair for tile in members_by_tile.values() for pair in combinations(tile, 2)
    )
    pair_counts = Counter(
        (left.node, right.node)
        for left, right in pairs
        if not set(left.marks) & set(right.marks)
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(len(zones)), 2)
        if zones[a] != "core" or zones[b] == "fringe"
    ]
    assert pair_counts == Counter(expected_pairs)
    assert any(
        member.is_core for tile in members_by_tile.values() for member in tile
    ) == (n_fringe > 0)
