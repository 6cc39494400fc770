import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricelens.llm.importance import (
    HashedNgrams,
    filter_sampled_documents,
    importance_sample,
)
from pricelens.llm.queries import benchmark_like_draw, read_table
from tests.llm.corpus import generate_words, sort_rows

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams_to_buckets(text, features):
    words = split_words(text)
    lengths = range(features.shortest, features.longest + 1)
    ngrams = [
        " ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    ]
    return [crc32(ngram.encode()) % features.n_buckets for ngram in ngrams]


def brute_force(rows, targets, percent, features, min_words, seed):
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams_to_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams_to_buckets(text, features)
    )
    totals = (
        source_counts.total() + features.n_buckets,
        target_counts.total() + features.n_buckets,
    )
    ratios = {
        bucket: (target_counts[bucket] + 1) * totals[0] / ((n + 1) * totals[1])
        for bucket, n in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams_to_buckets(text, features)
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(log_ratios[b] for b in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += [results[-1]] * (len(split_words(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sort_rows(results)


@given(
    st.lists(st.none() | st.text("aB1 \0_-\nÉ😀", max_size=12), min_size=1),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_batched_ngrams_do_not_cross_text_boundaries(texts, min_length, extra_length):
    features = HashedNgrams(min_length, min_length + extra_length, 1 << 20)
    buckets, text_indices, n_words = features.of(
        pa.array(["before", *texts], pa.string())[1:]
    )
    expected = [
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in hash_ngrams_to_buckets(text, features)
    ]
    assert sorted(zip(text_indices.tolist(), buckets.tolist())) == sorted(expected)
    assert n_words.tolist() == [len(split_words(text)) for text in texts]


def test_corpus_query_matches_brute_force(spark, corpus_folder, corpus):
    targets = [
        row.text for row in read_table(spark, corpus_folder, "benchmark").collect()
    ]
    result_df = benchmark_like_draw(spark, corpus_folder)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert sort_rows(result_df.collect()) == brute_force(
        corpus, targets, 10, HashedNgrams(1, 1), 20, 2024
    )


@pytest.mark.parametrize("targets", [["a b c", None, "", "Größe w1 w2"], []])
@pytest.mark.parametrize("percent", [0, 50, 100])
def test_edge_case_rows_match_brute_force(table, targets, percent):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "a b c"),
        (4, "A\0b c"),
        (4, "A\0b c"),
        (-5, "GRÖSSE Größe x_y"),
    ]
    rows += [(6, " ".join(generate_words(200_000, 1))), (7, "one")]
    target_df = table([(text,) for text in targets], "text string")
    features = HashedNgrams(1, 3, 97)
    result_df = importance_sample(
        table(rows), target_df, percent, features, min_words=2, seed=3
    ).select(*RESULT_COLUMNS)
    assert sort_rows(result_df.collect()) == brute_force(
        rows, targets, percent, features, 2, 3
    )


def test_ranks_are_consecutive_with_ties_and_many_duplicates(table):
    rows = [(doc_id, "a b") for doc_id in range(3000)] + [(7, "a b")] * 2000
    features = HashedNgrams()
    result_df = importance_sample(
        table(rows), table([(1, "a")]), 90, features, min_words=1
    ).select(*RESULT_COLUMNS)
    assert sort_rows(result_df.collect()) == brute_force(
        rows, ["a"], 90, features, 1, 0
    )


def test_empty_corpus_returns_no_rows(table):
    assert not importance_sample(table([]), table([(1, "a")])).collect()


def test_sampled_documents_resemble_target_and_preserve_columns(table):
    documents_df = table(
        [
            (n, " ".join(generate_words(40, n, n_distinct=50 if n % 5 == 0 else 5000)))
            for n in range(200)
        ]
    )
    target_df = table(
        [(n, " ".join(generate_words(400, -n, n_distinct=50))) for n in range(1, 50)]
    )
    sampled_df = filter_sampled_documents(
        documents_df, importance_sample(documents_df, target_df)
    )
    assert (
        sampled_df.columns == documents_df.columns
        and [row.doc_id % 5 for row in sampled_df.collect()] == [0] * 20
    )
