import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from pricelens.llm import queries
from pricelens.llm import top_k_search as search_module
from pricelens.llm.top_k_search import (
    Segment,
    build_block_index,
    quantize_embeddings,
    top_k_search,
)
from pricelens.sources.scratch import materialize
from tests.llm.corpus import sort_rows

VECTOR_SCHEMA = "vec_id long, weights array<long>"


def brute_force(rows, query_rows, k, skip_own_id):
    for query_id, query in {(vec_id, tuple(weights)) for vec_id, weights in query_rows}:
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, weights)), vec_id)
            for vec_id, weights in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(n_rows, n_clusters, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-100, 100, (n_clusters, 24))
    weights = centroids[rng.integers(n_clusters, size=n_rows)] + rng.integers(
        -spread, spread + 1, (n_rows, 24)
    )
    return list(enumerate(weights.tolist()))


def test_nearest_embeddings_matches_reference_sql(spark, corpus_folder):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_folder}/embeddings.parquet'"
        )
        expected = conn.sql(
            Path(queries.__file__).with_name("nearest_embeddings.sql").read_text()
        ).fetchall()
    result_df = queries.nearest_embeddings(spark, corpus_folder)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected and sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    ("block_size", "k", "spread"), [(1, 1, 1), (8, 5, 0), (8, 20, 3), (32, 5, 200)]
)
def test_matches_brute_force_across_segments_and_batches(table, block_size, k, spread):
    rows = make_clustered_vectors(900, 12, spread)
    index = build_block_index(
        table(rows, VECTOR_SCHEMA), block_size, segment_weights=6000
    )
    result_df = top_k_search(
        index, table(rows[::9], VECTOR_SCHEMA), k, skip_own_id=True, batch_weights=900
    )
    assert index.n_segments == 5
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, rows[::9], k, True)
    )


@pytest.mark.parametrize("skip_own_id", [False, True])
@pytest.mark.parametrize("k", [2, 50])
def test_handles_ties_duplicates_and_variable_length_vectors(table, k, skip_own_id):
    rows = [
        (-4, [0, 0]),
        (1, [3, -2]),
        (2, [3, -2]),
        (2, [3, -2]),
        (3, []),
        (4, [-5]),
        (5, [1, 1, 7] * 30_000),
    ]
    rows += [(4, [9, 9]), (6, [2**12 + 1, 1]), (7, [2**30 + 1, -(2**30) - 3])]
    vectors_df = table([*rows, (None, [9, 9]), (8, None)], VECTOR_SCHEMA)
    result_df = top_k_search(
        build_block_index(vectors_df, block_size=2), vectors_df, k, skip_own_id
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, rows, k, skip_own_id)
    )


@pytest.mark.parametrize(
    ("k", "spread", "most_hits"), [(3, 200, 0.6), (3, 0, 0.6), (250, 3, 1)]
)
def test_later_waves_prune_hits_using_current_top_k_threshold(
    table, monkeypatch, k, spread, most_hits
):
    def spy_hits(*args):
        hit_counts.append((hits_df := materialize(original_hits(*args))).count())
        return hits_df

    rows = make_clustered_vectors(600, 6, spread)
    hit_counts = []
    original_hits = search_module._hits
    original_waves = search_module._waves
    monkeypatch.setattr(search_module, "_hits", spy_hits)
    monkeypatch.setattr(
        search_module, "_waves", lambda n_segments, _: original_waves(n_segments, 1)
    )
    index = build_block_index(
        table(rows, VECTOR_SCHEMA), block_size=8, segment_weights=1600
    )
    result_df = top_k_search(
        index, table(rows[::9], VECTOR_SCHEMA), k, skip_own_id=True
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, rows[::9], k, True)
    )
    assert index.n_segments == 12 and len(hit_counts) == 3
    assert sum(hit_counts) <= most_hits * k * index.n_segments * len(rows[::9])


@pytest.mark.parametrize(
    ("weight", "kept_as"), [(-128, "tinyint"), (128, "smallint"), (2**31, "bigint")]
)
def test_stores_weights_in_narrowest_lossless_type(table, weight, kept_as):
    rows = [(1, [weight, 127]), (2, [127, 127]), (3, [-1, 1])]
    index = build_block_index(table(rows, VECTOR_SCHEMA))
    assert dict(index.blocks.dtypes)["forward"] == f"array<{kept_as}>"
    result_df = top_k_search(index, table(rows, VECTOR_SCHEMA), 3)
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, rows, 3, False)
    )


def test_queries_with_same_id_and_different_null_positions_are_scored_separately(table):
    index = build_block_index(table([(1, [5, 0]), (2, [None, 3])], VECTOR_SCHEMA))
    result_df = top_k_search(
        index, table([(9, [1, None]), (9, [None, 1]), (9, [0, 1])], VECTOR_SCHEMA), 1
    )
    assert sorted(result_df.collect()) == [(9, 1, 1, 5), (9, 1, 2, 3)]


def test_quantization_rounds_down_and_drops_invalid_vectors(table):
    rows = [
        (1, [0.5, -0.001, 0.0]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    result_df = quantize_embeddings(table(rows, "vec_id long, embedding array<float>"))
    assert sorted(result_df.collect()) == [(1, [128, -1, 0]), (6, [])]


def test_returns_no_rows_without_candidates_or_queries(table):
    vectors_df = table([(1, [1])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert not top_k_search(build_block_index(empty_df), vectors_df, 3).collect()
    assert not top_k_search(build_block_index(vectors_df), empty_df, 3).collect()
    assert not top_k_search(
        build_block_index(vectors_df), vectors_df, 3, skip_own_id=True
    ).collect()


def test_raises_on_int64_score_overflow(table):
    vectors_df = table([(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(Exception, match="too large"):
        top_k_search(build_block_index(vectors_df), vectors_df, 1).collect()


def test_score_bounds_prune_most_blocks_of_clustered_vectors(table):
    rows = make_clustered_vectors(6000, 20, 3)
    blocks = build_block_index(
        table(rows, VECTOR_SCHEMA), block_size=16
    ).blocks.toArrow()
    segment, query_rows = Segment(blocks), rows[::100]
    segment.search(pa.array([weights for _, weights in query_rows]), 5)
    assert segment.n_scored < 0.3 * len(query_rows) * len(blocks)


def test_distributes_duplicate_rows_evenly_across_segments(spark):
    vectors_df = spark.range(9000).select(
        least("id", lit(10)).alias("vec_id"), lit([1, 2]).alias("weights")
    )
    index = build_block_index(vectors_df, segment_weights=2000)
    sizes = [
        size
        for _, size in index.blocks.groupBy("segment")
        .agg(F.sum(F.size("ids")))
        .collect()
    ]
    assert sum(sizes) == 9000 and max(sizes) < 1300
    result_df = top_k_search(index, vectors_df.where("vec_id = 1"), 3, skip_own_id=True)
    assert sorted(result_df.collect()) == [(1, 1, 0, 5), (1, 2, 2, 5), (1, 3, 3, 5)]
