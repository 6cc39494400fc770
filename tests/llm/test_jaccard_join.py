import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from pricelens.llm import frames, shingles
from pricelens.llm.jaccard_join import drop_near_duplicates, jaccard_join
from pricelens.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    find_connected_components,
    replace_random_words,
    generate_words,
    sort_rows,
    split_words,
)


def brute_force_jaccard_clusters(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    links = [
        (a, b)
        for a, b in combinations(
            sorted(valid_indices, key=lambda i: len(shingle_sets[i])), 2
        )
        if 100 * len(shingle_sets[a]) >= percent * len(shingle_sets[b])
        and (100 + percent) * len(shingle_sets[a] & shingle_sets[b])
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    n_links = Counter(node for link in links for node in link)
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in rows}, [(rows[a][0], rows[b][0]) for a, b in links]
    )
    return sort_rows(
        (doc_id, len(shingle_sets[i]), component_ids[doc_id], n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_corpus():
    """Build a corpus of sliding-window passages, clusters of edited copies, and small-vocabulary texts."""
    passage = generate_words(400, 1)
    template = generate_words(120, 2)
    texts = [passage[start : start + 60] for start in range(0, 340, 2)]
    texts += [replace_random_words(template, n % 5, n) for n in range(150)]
    texts += [
        template + replace_random_words(generate_words(50, n % 6), n % 3, n)
        for n in range(90)
    ]
    texts += [generate_words(5 + n % 40, n, n_distinct=2 + n % 3) for n in range(150)]
    ids = random.Random(3).sample(range(-300, 3000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize(
    ("width", "percent", "sample_one_in", "region_size"),
    [(5, 80, 128, 1000), (4, 85, 3, 40), (2, 95, 1, 12)],
)
def test_join_is_exact_regardless_of_partitioning(
    table, monkeypatch, width, percent, sample_one_in, region_size
):
    monkeypatch.setattr(shingles, "_SAMPLE_ONE_IN", sample_one_in)
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 5000)
    joined_df = jaccard_join(
        table(make_near_duplicate_corpus()),
        width,
        percent / 100,
        region_size=region_size,
    )
    assert sort_rows(joined_df.collect()) == brute_force_jaccard_clusters(
        make_near_duplicate_corpus(), width, percent
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    def make_word(position):
        is_edited = pmod(F.hash("id"), lit(100)) == position % 100
        return format_string(
            "w%d-%d", position, when(is_edited, col("id")).otherwise(-1)
        )

    text = array_join(transform(sequence(lit(1), lit(200)), make_word), " ")
    joined_df = jaccard_join(
        spark.range(40_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert joined_df.select("n_links", "component_id").distinct().collect() == [
        (39_999, 0)
    ]


def test_edge_case_rows(table, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    long_doc_words = generate_words(300_000, 4)
    threshold_words = generate_words(14, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "One two"),
        (6, "one\tTWO "),
        (None, "one two"),
        (7, "É"),
    ]
    rows += [
        (8, "é"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(replace_random_words(long_doc_words, 50, 1))),
        (11, "twice"),
        (11, "twice"),
    ]
    rows += [
        (12, " ".join(threshold_words)),
        (13, " ".join(threshold_words[:12])),
        (13, "the same id"),
    ]
    rows += [(n, "a very common text of some words") for n in range(100, 1300)]
    assert sort_rows(
        jaccard_join(table(rows)).collect()
    ) == brute_force_jaccard_clusters(rows, 5, 80)


def test_keeps_one_document_per_cluster(table):
    words = generate_words(100, 6)
    expected = [
        (1, " ".join(words)),
        (3, None),
        (4, None),
        (5, "twice"),
        (None, "twice"),
    ]
    documents_df = table(
        [
            *expected,
            (2, " ".join(replace_random_words(words, 1, 1))),
            (5, "twice"),
            (6, "Twice"),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_table(table):
    assert jaccard_join(table([])).count() == 0


def test_corpus_query_matches_brute_force(spark, corpus_folder, corpus):
    assert sort_rows(
        near_duplicate_documents(spark, corpus_folder).collect()
    ) == brute_force_jaccard_clusters(corpus, 4, 85)
