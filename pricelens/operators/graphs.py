"""Iterative graph algorithms built on joins. State is periodically materialized to truncate the lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from pricelens.operators.joins import find_hot_keys, skew_join
from pricelens.sources.scratch import IterationState, materialize

_LEVELS_PER_PASS = 6


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes reachable from the roots (``node``) via the edges (``source``, ``target``).

    ``depth`` is the shortest path length, and ``parent`` is the smallest predecessor on the previous level.
    Each pass expands several levels with a single shuffle of the edges. Edges into visited nodes are
    then pruned, so later passes over a deep graph process only the remaining subgraph.
    """
    frontier = roots.select(
        "node",
        lit(0).cast("bigint").alias("depth"),
        lit(None).cast("string").alias("parent"),
    )
    results, edge_state = [], IterationState()
    while True:
        visited = frontier.withColumn("is_new", lit(True))
        for _ in range(_LEVELS_PER_PASS):
            visited = _expand_frontier(visited, edges)
        visited = materialize(visited)
        results.append(visited.where("not is_new").drop("is_new"))
        frontier = visited.where("is_new")
        if frontier.isEmpty():
            return reduce(DataFrame.union, results)
        visited_targets = visited.select(col("node").alias("target"))
        edges = edge_state.replace(
            skew_join(edges, visited_targets, ["target"], "left_anti")
        )


def _expand_frontier(visited: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance one level: clear ``is_new`` on visited nodes and add the frontier's unvisited successors as new."""
    visited_exprs = "node, depth, parent, false"
    successor_exprs = "target, depth + 1, node, true"
    return (
        visited.join(edges, expr("is_new and node = source"), "left")
        .selectExpr(
            f"stack(2, {visited_exprs}, {successor_exprs}) as (node, depth, parent, is_new)"
        )
        .where("node is not null")
        .groupBy("node")
        .agg(F.min(struct("depth", "parent", "is_new")).alias("way"))
        .select("node", "way.*")
    )


def chain_ends(edges: DataFrame) -> DataFrame:
    """Follow edges (``node``, ``next``; one per node) to the terminal node of each chain.

    Returns ``node``, ``end`` and ``n_steps``; the last two are null if the chain enters a cycle. Pointer
    jumping doubles the distance covered each iteration, so a chain of length n takes log n iterations.
    """
    pointers = edges.select(
        "node", col("next").alias("end"), lit(1).cast("bigint").alias("n_steps")
    )
    n_unresolved, state = None, IterationState()
    while True:
        next_hops = pointers.select(
            col("node").alias("end"), struct("end", "n_steps").alias("onward")
        )
        pointers = state.replace(
            skew_join(pointers, next_hops, ["end"], "left").select(
                "node",
                coalesce("onward.end", "end").alias("end"),
                (col("n_steps") + coalesce("onward.n_steps", lit(0))).alias("n_steps"),
                col("onward").isNull().alias("arrived"),
            )
        )
        n_unresolved, prev_n_unresolved = (
            pointers.where("not arrived").count(),
            n_unresolved,
        )
        # If an iteration resolves no chains, all remaining chains lead into cycles.
        if n_unresolved in (0, prev_n_unresolved):
            break
    return pointers.select(
        "node",
        *(when(col("arrived"), col(name)).alias(name) for name in ("end", "n_steps")),
    )


def connected_components(nodes: DataFrame, edge_pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node connected to it. ``edge_pairs`` has two columns.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations is
    polylogarithmic in the size of the largest component.
    """
    ordered_edges = edge_pairs.dropna().select(
        greatest(*edge_pairs.columns).alias("high"),
        least(*edge_pairs.columns).alias("low"),
    )
    edge_state = IterationState()
    neighbour_state = IterationState()
    edges = edge_state.replace(ordered_edges.where("high != low").distinct())
    while True:
        endpoints = edges.selectExpr("stack(2, high, low, low, null) as (node, lower)")
        min_neighbours = neighbour_state.replace(
            endpoints.groupBy("node")
            .agg(F.min("lower").alias("lowest"), count("*").alias("n_edges"))
            .dropna(subset=["lowest"])
        )
        # Converged when all components are stars: every node with a smaller neighbour has exactly one edge.
        if min_neighbours.where("n_edges > 1").isEmpty():
            break
        edges = edge_state.replace(
            _star_steps(edges, min_neighbours, find_hot_keys(endpoints, ["node"]))
        )
    components = nodes.join(
        min_neighbours.select("node", col("lowest").alias("component")), "node", "left"
    )
    return components.withColumn("component", coalesce("component", "node"))


def _star_steps(
    edges: DataFrame, min_neighbours: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Link each node's larger (large-star) and then smaller (small-star) neighbours to its minimum neighbour."""
    large_star = skew_join(
        edges,
        min_neighbours.select(col("node").alias("low"), "lowest"),
        ["low"],
        "left",
        hot=hot_keys,
    ).select("high", coalesce("lowest", "low").alias("low"))
    centres = large_star.groupBy("high").agg(F.min("low").alias("centre"))
    other_endpoint = when(col("low") == col("centre"), col("high")).otherwise(
        col("low")
    )
    small_star = skew_join(large_star, centres, ["high"], hot=hot_keys)
    return small_star.select(
        other_endpoint.alias("high"), col("centre").alias("low")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges (``source``, ``target``) between nodes.

    Dangling nodes distribute their score evenly across all nodes. The graph is partitioned once, and
    each iteration shuffles only the scores, which are pre-aggregated per task.
    """
    n_nodes = max(nodes.count(), 1)
    successors = edges.groupBy(col("source").alias("node")).agg(
        collect_list("target").alias("successors")
    )
    adjacency_df = materialize(nodes.select("node").join(successors, "node", "left"))
    # If an executor is lost, its cached partitions are recomputed from the materialized table.
    graph = (
        adjacency_df.repartition(max(adjacency_df.rdd.getNumPartitions(), 2), "node")
        .sortWithinPartitions("node")
        .persist()
    )
    try:
        scored_df, state = graph.withColumn("score", lit(1 / n_nodes)), IterationState()
        for _ in range(iterations):
            # Contributions from dangling nodes are aggregated under the null node.
            contribution = col("score") / coalesce(array_size("successors"), lit(1))
            incoming_df = state.replace(
                scored_df.select(contribution.alias("share"), "successors")
                .select("share", explode_outer("successors").alias("node"))
                .groupBy("node")
                .agg(F.sum("share").alias("received"))
            )
            dangling_share = (
                sum(row.received for row in incoming_df.where("node is null").take(1))
                / n_nodes
            )
            score = (1 - damping) / n_nodes + damping * (
                coalesce("received", lit(0.0)) + dangling_share
            )
            scored_df = graph.join(incoming_df, "node", "left").withColumn(
                "score", score
            )
        return materialize(scored_df.select("node", "score"))
    finally:
        graph.unpersist()
