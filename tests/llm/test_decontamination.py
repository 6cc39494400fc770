import re
from collections import defaultdict
from itertools import combinations

import pytest

from pricelens.llm import decontamination, frames
from pricelens.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
    find_skipped_items,
)
from pricelens.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import replace_random_words, generate_words, sort_rows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
QUESTION_WORDS = [f"q{number}" for number in range(13)]


def make_text_with_substitutions(positions):
    words = [
        f"other{i}" if i in positions else word for i, word in enumerate(QUESTION_WORDS)
    ]
    return " ".join([*generate_words(9, 1), *words, *generate_words(5, 2)])


def brute_force_contamination(documents, items):
    """Yield each document's expected result from all alignments where 11 of 13 consecutive words match an item."""
    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in documents:
        alignments = defaultdict(list)
        leaked_positions = set()
        matched_item_ids = set()
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index.get(word, ()):
                alignments[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), positions in alignments.items():
            for start in range(len(positions) - 10):
                if positions[start + 10] - positions[start] < 13:
                    leaked_positions.update(positions[start : start + 11])
                    matched_item_ids.add(item_id)
        yield doc_id, bool(leaked_positions), len(leaked_positions), min(
            matched_item_ids, default=None
        )


@pytest.fixture(params=[0, 1000], ids=["compared", "hashed"])
def either_verification(request, monkeypatch):
    monkeypatch.setattr(decontamination, "_SELECTIONS_PER_COMPARISON", request.param)


@pytest.mark.usefixtures("either_verification")
@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_tolerates_at_most_two_substitutions(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    cases = [positions for n in range(4) for positions in combinations(range(13), n)]
    documents_df = table(
        [
            (doc_id, make_text_with_substitutions(positions))
            for doc_id, positions in enumerate(cases)
        ]
    )
    actual = find_contamination(
        documents_df, table([(1, " ".join(QUESTION_WORDS))], BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (
            (doc_id, True, 13 - len(positions), 1)
            if len(positions) <= 2
            else (doc_id, False, 0, None)
        )
        for doc_id, positions in enumerate(cases)
    )


@pytest.mark.usefixtures("either_verification")
def test_detects_short_items_and_tolerates_one_substitution_from_7_words(table):
    items = {
        length: [f"q{length}x{i}" for i in range(length)] for length in range(3, 13)
    }
    cases = [
        (length, replaced)
        for length in items
        for n in range(3)
        for replaced in combinations(range(length), n)
    ]
    documents, expected = [], []
    for doc_id, (length, replaced) in enumerate(cases):
        words = [
            "other" if i in replaced else word for i, word in enumerate(items[length])
        ]
        documents.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(doc_id % 3, 1),
                        *words,
                        *generate_words(doc_id % 2, 2),
                    ]
                ),
            )
        )
        is_leak = len(replaced) <= (1 if length >= 7 else 0)
        expected.append(
            (doc_id, True, length - len(replaced), length)
            if is_leak
            else (doc_id, False, 0, None)
        )
    benchmark_df = table(
        [(length, " ".join(words)) for length, words in items.items()],
        BENCHMARK_ITEM_SCHEMA,
    )
    actual = find_contamination(table(documents), benchmark_df).collect()
    assert sum(row.contaminated for row in actual) == len(items) + sum(range(7, 13))
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_short_questions_and_scripts_without_spaces(table):
    benchmark_df = table(
        [
            (1, "Who wrote the novel Moby Dick?"),
            (2, "世界上最长的河流是哪一条河流它有多长？"),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )
    texts = [
        "Quiz: who wrote the novel Moby-Dick, then?",
        "请问世界上最大的河流是哪一条河流它有多长呢",
        "世界上最高的山",
        "Moby Dick",
    ]
    actual = find_contamination(table(list(enumerate(texts))), benchmark_df).collect()
    assert sorted(actual) == [
        (0, True, 6, 1),
        (1, True, 17, 2),
        (2, False, 0, None),
        (3, False, 0, None),
    ]


def test_shared_preamble_matches_brute_force(table):
    preamble = generate_words(16, "preamble")
    bodies = [
        [*generate_words(n % 3, -n), *preamble, *generate_words(12, n, n_distinct=9)]
        for n in range(1, 61)
    ]
    items = [(n, " ".join(body)) for n, body in enumerate(bodies + bodies[:20])]
    excerpts = [
        replace_random_words(bodies[n % 60][n % 11 : 14 + n % 17], n % 4, n)
        for n in range(300)
    ]
    documents = [
        (n, " ".join([*generate_words(n % 5, n), *words, *generate_words(n % 7, n, 9)]))
        for n, words in enumerate(excerpts)
    ]
    expected = sort_rows(brute_force_contamination(documents, items))
    assert {contaminated for _, contaminated, *_ in expected} == {False, True}
    assert (
        sort_rows(
            find_contamination(
                table(documents), table(items, BENCHMARK_ITEM_SCHEMA)
            ).collect()
        )
        == expected
    )


def test_shared_preamble_avoids_comparing_hits_with_every_item(table, monkeypatch):
    original_compare = decontamination._compared
    max_contexts_per_seed = []

    def compare_spy(hits, items, overlap):
        max_contexts_per_seed.append(
            items.groupBy("seed").count().agg({"count": "max"}).first()[0]
        )
        return original_compare(hits, items, overlap)

    monkeypatch.setattr(decontamination, "_compared", compare_spy)
    rows = [
        (n, " ".join([*QUESTION_WORDS, *(f"own{n}x{i}" for i in range(15))]))
        for n in range(1000)
    ]
    actual = find_contamination(
        table(rows[500:]), table(rows[:500], BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows((n, True, 13, 0) for n in range(500, 1000))
    assert max_contexts_per_seed == [1]


@pytest.mark.usefixtures("either_verification")
def test_edge_case_rows(table):
    question = " ".join(QUESTION_WORDS)
    short_question = "which river runs through the old town today"
    benchmark_df = table(
        [
            (1, question),
            (1, question),
            (None, short_question),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )
    contaminated_rows = [
        (1, question.upper().replace(" ", "!!\n")),
        (2, " ".join([*generate_words(200_000, 3), question])),
        (None, question),
        (3, f"Tell me: {short_question}?"),
        (3, f"Tell me: {short_question}?"),
    ]
    clean_rows = [
        (None, "fine"),
        (3, "fine"),
        (4, None),
        (5, ""),
        (6, "too short"),
        (7, short_question.replace("town today", "x")),
    ]
    assert sorted(
        row.item_id for row in find_skipped_items(benchmark_df).collect()
    ) == [3, 4, 5]
    documents_df = table(contaminated_rows + clean_rows)
    expected_leaks = [
        (n, True, 8, None) if short_question in text else (n, True, 13, 1)
        for n, text in contaminated_rows
    ]
    actual = find_contamination(documents_df, benchmark_df).collect()
    assert sort_rows(actual) == sort_rows(
        expected_leaks + [(n, False, 0, None) for n, _ in clean_rows]
    )
    clean_df = decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_empty_tables(table):
    assert (
        find_contamination(
            table([]), table([(1, " ".join(QUESTION_WORDS))], BENCHMARK_ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        decontaminate(
            table([(1, " ".join(QUESTION_WORDS))]), table([], BENCHMARK_ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_mask_wider_than_window():
    with pytest.raises(ValueError, match="fit"):
        OverlapConfig(window=8)


def test_corpus_query_matches_brute_force(spark, corpus_folder, corpus):
    expected = sort_rows(
        brute_force_contamination(
            corpus, read_table(spark, corpus_folder, "benchmark").collect()
        )
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert (
        sort_rows(benchmark_contamination(spark, corpus_folder).collect()) == expected
    )
