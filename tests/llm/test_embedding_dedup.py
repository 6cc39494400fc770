import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, sin, transform

from pricelens.llm.embedding_dedup import find_embedding_duplicates
from pricelens.llm.pivots import Pivots
from pricelens.llm.queries import near_duplicate_embeddings, read_table
from tests.llm.corpus import find_connected_components, sort_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sort_rows(
        (n, n_links, component_ids[n], component_ids[n] == n)
        for n, n_links in zip(ids.tolist(), adjacency.sum(1).tolist())
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(table):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    above_threshold = make_vectors_at_cosine(originals[:1000], 0.9301, rng)
    below_threshold = make_vectors_at_cosine(originals[2000:], 0.9299, rng)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.vstack([originals, above_threshold, below_threshold]).tolist()
        )
    ]
    actual = find_embedding_duplicates(table(rows, EMBEDDING_SCHEMA)).collect()
    duplicates = {(row.vec_id, row.component_id) for row in actual if not row.kept}
    assert duplicates <= {(3000 + n, n) for n in range(1000)}
    assert len(duplicates) >= 950


def make_anisotropic_vectors(n_originals, n_duplicates):
    rng = np.random.default_rng(3)
    originals = make_vectors_at_cosine(
        normalize_vectors(np.ones((n_originals, 64))), math.sqrt(0.7), rng
    )
    return np.vstack(
        [originals, make_vectors_at_cosine(originals[:n_duplicates], 0.9301, rng)]
    )


def create_embeddings_df(spark, vectors):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors.astype(np.float32)),
    }
    return spark.createDataFrame(pa.table(columns)).withColumn("label", lit(0))


def test_recall_against_brute_force_on_anisotropic_vectors(spark):
    vectors = make_anisotropic_vectors(20_000, 5000)
    sample_df = find_embedding_duplicates(create_embeddings_df(spark, vectors)).where(
        "vec_id % 20 = 0"
    )
    actual_counts = np.array([row.n_links for row in sorted(sample_df.collect())])
    expected_counts = np.array(
        [(vectors @ query >= 0.93).sum() - 1 for query in vectors[::20]]
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.96 * expected_counts.sum()


def test_lists_per_vector_increase_with_pivot_count():
    vectors = make_anisotropic_vectors(12_000, 2000)
    list_counts = []
    for n_pivots in (100, 8000):
        pivots = Pivots.fitted(vectors[2000 : 2000 + n_pivots], 0.93, recall=0.99)
        left_pivots, right_pivots = (
            pivots.describe(side, pivots.axes(), 0.93)[0]
            for side in (vectors[:2000], vectors[-2000:])
        )
        n_recalled = sum(
            bool({*left[: pivots.n_lists]} & {*right[: pivots.n_lists]})
            and len({*left} & {*right}) >= pivots.min_shared
            for left, right in zip(left_pivots, right_pivots)
        )
        list_counts.append(pivots.n_lists)
        assert n_recalled >= 0.96 * 2000
    assert list_counts[0] < list_counts[1]


def test_full_recall_finds_all_links(spark):
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, make_anisotropic_vectors(20_000, 5000)),
        recall=1,
        list_size=3000,
    )
    assert sort_rows(result_df.where("not kept").collect()) == sort_rows(
        (20_000 + n, 1, n, False) for n in range(5000)
    )


@pytest.mark.parametrize("recall", [0.99, 1])
def test_counts_each_link_once_in_large_cluster(table, recall):
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.normal(size=(200, 32)))
    core = make_vectors_at_cosine(centres[[0] * 300], 0.995, rng)
    fringe = make_vectors_at_cosine(centres[[0] * 100], 0.975, rng)
    vectors = np.vstack([centres, core, core[:20], fringe, centres[[1] * 50]])
    rows = [(1000 - n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    result_df = find_embedding_duplicates(
        table(rows, EMBEDDING_SCHEMA), recall=recall, list_size=40
    )
    assert sort_rows(result_df.collect()) == brute_force_dedup(rows)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    embedding = transform(
        sequence(lit(1), lit(16)), lambda axis: sin(axis) + F.hash("id", axis) / 2**36
    )
    embeddings_df = spark.range(60_000).select(
        col("id").alias("vec_id"), embedding.alias("embedding")
    )
    result_df = find_embedding_duplicates(embeddings_df, label=None)
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (59_999, 0)
    ]


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    singleton_rows += [(None, [1.0, 2.0], 1)]
    linked_rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1e-30, 2.1e-30], 1),
    ]
    high_dim_rows = [
        (40, [0.0] * 50_000 + [1.0, 2.0], 1),
        (41, [0.0] * 50_000 + [1.0, 2.1], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in singleton_rows] + [
        (n, 3, 1, n == 1) for n, *_ in linked_rows
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert sort_rows(
        find_embedding_duplicates(
            table(singleton_rows + linked_rows + high_dim_rows, EMBEDDING_SCHEMA)
        ).collect()
    ) == sort_rows(expected)


def test_empty_table(table):
    assert find_embedding_duplicates(table([], EMBEDDING_SCHEMA)).count() == 0


def test_corpus_query_matches_brute_force(spark, corpus_folder):
    rows = read_table(spark, corpus_folder, "embeddings").collect()
    assert sort_rows(
        near_duplicate_embeddings(spark, corpus_folder).collect()
    ) == brute_force_dedup(rows)
