import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pricelens.llm.queries import document_shards
from pricelens.llm.sharding import assign_kd_shards, write_shards
from tests.llm.corpus import sort_rows

DOCUMENT_SCHEMA = "doc_id long, x double, y double, source string, size long"


def group_by_shard(rows):
    """Group rows by shard and assert that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_partitions_square_grid_into_quadrants(table):
    rows = [
        (20 * x + y, float(x), float(y), "a", 10) for x in range(20) for y in range(20)
    ]
    shards = group_by_shard(
        assign_kd_shards(
            table(rows, DOCUMENT_SCHEMA),
            ["source", "x", "y"],
            "size",
            target_bytes=1000,
        ).collect()
    )
    quadrants = {
        shard: {(row.x // 10, row.y // 10) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_splits_at_size_weighted_median(table):
    rows = [(n, float(n), 0.0, "a", 90 if n < 10 else 10) for n in range(100)]
    shards = group_by_shard(
        assign_kd_shards(
            table(rows, DOCUMENT_SCHEMA), ["x"], "size", n_shards=2
        ).collect()
    )
    assert sorted(row.doc_id for row in shards[0]) == list(range(10))


def test_balances_shards_with_skew_and_edge_case_rows(table):
    rng = random.Random(1)
    rows = [(n, 1.0, 1.0, "hot", 100) for n in range(3000)]
    rows += [
        (n, rng.random(), rng.random(), f"s{n % 7}", rng.randrange(200))
        for n in range(3000, 4000)
    ]
    rows += [
        (None, None, None, None, None),
        (-1, math.nan, math.inf, "", 0),
        *[(-2, -1e308, 1e308, "twice", 5)] * 2,
    ]
    input_df = table(rows, DOCUMENT_SCHEMA)
    actual = assign_kd_shards(
        input_df, ["source", "x", "y"], "size", n_shards=5, group="source"
    ).collect()
    assert repr(sort_rows(row[:-2] for row in actual)) == repr(
        sort_rows(input_df.collect())
    )
    sizes = [
        sum(row.size or 0 for row in shard) for shard in group_by_shard(actual).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.02)


def test_small_groups_are_not_split_across_shards(table):
    rows = [(n, 1.0, 1.0, f"group {n % 1000}", 10) for n in range(3000)]
    actual = assign_kd_shards(
        table(rows, DOCUMENT_SCHEMA), ["x"], "size", n_shards=3, group="source"
    ).collect()
    assert (
        len(group_by_shard(actual)) == 3
        and len({(row.source, row.shard) for row in actual}) == 1000
    )


def test_handles_fewer_rows_than_shards(table):
    assert (
        assign_kd_shards(
            table([], DOCUMENT_SCHEMA), ["x"], "size", target_bytes=10
        ).count()
        == 0
    )
    (row,) = assign_kd_shards(
        table([(1, 1.0, 1.0, "a", 10**9)], DOCUMENT_SCHEMA), ["x"], "size", n_shards=4
    ).collect()
    assert 0 <= row.shard < 4 and row.slot == 0


def test_writes_shards_in_slot_order_with_manifest(spark, table, output):
    rows = [(n, float(n % 17), None, None, 10) for n in range(300)] + [
        (None, None, None, None, None)
    ] * 2
    sharded_df = assign_kd_shards(
        table(rows, DOCUMENT_SCHEMA), ["x"], "size", n_shards=3
    )
    manifest = write_shards(sharded_df, output).collect()
    assert {entry.shard for entry in manifest} == {0, 1, 2} and sum(
        entry.n_rows for entry in manifest
    ) == len(rows)
    for entry in manifest:
        file = Path(output, entry.file)
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(entry.first_slot, entry.first_slot + entry.n_rows))
        assert file.stat().st_size == entry.file_bytes
    assert sort_rows(
        spark.read.parquet(output).select(sharded_df.columns).collect()
    ) == sort_rows(sharded_df.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, output)


def test_empty_input_returns_empty_manifest(table, output):
    assert (
        write_shards(
            assign_kd_shards(table([], DOCUMENT_SCHEMA), ["x"], "size", n_shards=2),
            output,
        ).count()
        == 0
    )


def test_document_shards_partitions_corpus_evenly(spark, corpus_folder, corpus):
    actual = document_shards(spark, corpus_folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in corpus
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    sizes = {
        shard: sum(row.size for row in rows)
        for shard, rows in group_by_shard(actual).items()
    }
    expected_sizes = dict.fromkeys(range(24), sum(sizes.values()) / 24)
    assert sizes == pytest.approx(expected_sizes, abs=max(row.size for row in actual))


def compute_reference_shards(rows, n_shards, first_shard=0):
    """Map each id to its k-d tree shard. Rows are (id, x, y, source, size) and must have distinct coordinates."""
    if n_shards == 1:
        return {row[0]: first_shard for row in rows}
    axis = max(
        (1, 2), key=lambda i: max(row[i] for row in rows) - min(row[i] for row in rows)
    )
    rows, n_left = sorted(rows, key=lambda row: row[axis]), n_shards // 2
    prefix_sums = [0, *accumulate(row[4] for row in rows)]
    split_index = min(
        range(len(prefix_sums)),
        key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * n_left / n_shards),
    )
    return compute_reference_shards(
        rows[:split_index], n_left, first_shard
    ) | compute_reference_shards(
        rows[split_index:], n_shards - n_left, first_shard + n_left
    )


def test_shards_match_reference_kd_tree(table):
    rng = random.Random(4)
    xs, ys = (
        rng.sample([0, 4095, *rng.sample(range(5, 4090, 5), 498)], 500)
        for _ in range(2)
    )
    rows = [
        (n, float(x), float(y), "a", rng.randrange(1, 1000))
        for n, (x, y) in enumerate(zip(xs, ys))
    ]
    sharded_df = assign_kd_shards(
        table(rows, DOCUMENT_SCHEMA), ["x", "y"], "size", n_shards=7
    )
    assert dict(
        sharded_df.select("doc_id", "shard").collect()
    ) == compute_reference_shards(rows, 7)


def test_colocates_duplicate_texts_regardless_of_language(spark, table, tmp_path):
    rows = [
        (2 * n + (lang == "de"), "w " * (n % 90) + str(n), lang)
        for n in range(12_000)
        for lang in ("en", "de")
    ]
    table(rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        document_shards(spark, str(tmp_path))
        .select("text_crc32", "shard")
        .distinct()
        .count()
        == 12_000
    )
