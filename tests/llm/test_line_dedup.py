import random

import pytest

from pricelens.llm import frames
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.queries import deduplicated_lines
from tests.llm.corpus import sort_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def brute_force_line_dedup(rows):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i] for i in window_indices)
            if window in seen_windows:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen_windows.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and cleaned_text,
            len(lines),
            len(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


def test_removes_later_occurrences_and_merges_overlapping_windows(table):
    rows = [
        (2, "own\na\nb\n\nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother"),
        (4, "x\nx\nx\nx\nx"),
    ]
    cleaned_texts = dict(
        remove_repeated_lines(table(rows)).select("doc_id", "text").collect()
    )
    assert cleaned_texts == {1: "a\nb\nc\nd", 2: "own\nend", 3: "a\nb\nother", 4: "x"}


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_edge_case_rows_and_skewed_window(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices(["a", "b", "ab", "é", "", " "], k=rng.randrange(9))))
        for n in range(200)
    ]
    rows += [(n, f"own {n}\nall\nrights\nreserved") for n in range(1000, 3000)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "\n\n\n\n\n"),
        (None, "all\nrights\nreserved"),
        *[(-4, "1\n2\n3")] * 2,
    ]
    rows += [(5000, "\n".join(str(n % 30_000) for n in range(60_000)))]
    cleaned_df = remove_repeated_lines(table(rows))
    assert sort_rows(
        cleaned_df.select(*RESULT_COLUMNS).collect()
    ) == brute_force_line_dedup(rows)
    assert cleaned_df.select("key", "lines", "row").distinct().collect() == [
        ("extra",) * 3
    ]


def test_empty_table(table):
    assert remove_repeated_lines(table([])).count() == 0


def test_corpus_query_matches_brute_force(spark, corpus_folder, corpus):
    assert sort_rows(
        deduplicated_lines(spark, corpus_folder).select(*RESULT_COLUMNS).collect()
    ) == brute_force_line_dedup(corpus)
