import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, product
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    greatest,
    lit,
    rand,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from pricelens.operators import graphs, joins, sampling, similarity, sketches, timelines
from pricelens.operators.evaluation import area_under_curve
from pricelens.operators.medians import exact_medians
from pricelens.sources.sinks import write_table
from tests.brute_force.competitors import is_one_edit
from tests.brute_force.tables import group
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.small_shop import START_TIME


@pytest.fixture
def draw():
    return random.Random(1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(spark, monkeypatch, how, nulls_match):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    df = spark.createDataFrame(
        list(enumerate(["hot", None, "lonely"] * 20 + ["a", "b"])), "id int, key string"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("c", 5)], "key string, value int"
    )
    expected = df.join(
        lookup_df,
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key,
        how,
    )
    assert len(joins.find_hot_keys(df, ["key"])) == 3
    assert_same_rows(
        joins.skew_join(df, lookup_df, ["key"], how, nulls_match),
        expected.drop(lookup_df.key),
    )


def test_key_with_tiny_fraction_of_rows_is_not_hot(spark):
    df = spark.range(3_000_000).select(greatest("id", lit(1000)).alias("key"))
    assert joins.find_hot_keys(df, ["key"]) == {}


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "identical rows"]
)
def test_skew_join_balances_hot_key_across_partitions(spark, columns):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(600_000, numPartitions=64).withColumn("key", key).select(columns)
    joined = joins.skew_join(df, df.groupBy("key").count(), ["key"])
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 1.4 * sum(partition_sizes) / len(partition_sizes)


def test_samples_are_exact_size_uniform_and_deterministic(spark):
    df = spark.range(10_000).withColumn(
        "group", when(col("id") < 3, "few").when(col("id") > 9, "many")
    )
    sample = to_sorted_tuples(sampling.sample_rows(df, "id", 1000, seed=1))
    assert sample == to_sorted_tuples(
        sampling.sample_rows(df.orderBy(rand(1)), "id", 1000, seed=1)
    )
    assert (
        len(
            set(sample)
            & set(to_sorted_tuples(sampling.sample_rows(df, "id", 1000, seed=2)))
        )
        < 150
    )
    assert all(
        65 < size < 135 for size in Counter(row[0] // 1000 for row in sample).values()
    )
    per_group = sampling.sample_per_group(df, "group", "id", 5, seed=1)
    assert Counter(row.group for row in per_group.collect()) == {"few": 3, "many": 5}


def test_medians_are_exact(spark, draw):
    sizes = 1, 2, 3, 4, 1999, 2000, 30_001, 60_000
    groups = {size: [draw.lognormvariate(0, 1) for _ in range(size)] for size in sizes}
    groups |= {
        -1: [1.0] * 5000 + [2.0] * 5000,
        None: [draw.choice([1.0, 2.0, 3.0]) for _ in range(999)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [(0, None)]
    medians = exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", "median"
    )
    assert dict(medians.collect()) == {
        key: median(values) for key, values in groups.items()
    }


def _fetches(rng, keys, first_id=0):
    """Generate random fetches concentrated in a few hours, with many duplicate timestamps."""
    times = [START_TIME + timedelta(minutes=20 * rng.randrange(40)) for _ in range(300)]
    return [
        (rng.choice(keys), time, i, rng.choice([1, 1, 2, None]))
        for i, time in enumerate(times, first_id)
    ]


FETCH_SCHEMA = "key string, fetched_at timestamp, fetch_id bigint, value int"


@pytest.fixture(params=[joins.MIN_HOT_ROWS, 15], ids=["calm hours", "crowded hours"])
def crowding(request, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", request.param)


def test_burst_within_one_hour_is_split_into_many_time_slots(spark):
    seconds = when(col("id") % 3 == 0, col("id") % 600).otherwise(col("id") * 60)
    df = spark.range(30_000).select(
        lit("host").alias("key"), timestamp_seconds(seconds).alias("fetched_at")
    )
    slot_sizes = [
        size for _, size in df.groupBy(timelines.time_slot(df, "key")).count().collect()
    ]
    assert max(slot_sizes) < 100 and len(slot_sizes) < 1000


@pytest.mark.usefixtures("crowding")
def test_sequences_continue_across_hour_boundaries(spark, draw):
    fetches = _fetches(draw, "aaaaaaaaabbc")
    expected = []
    for history in group(sorted(fetches), lambda fetch: fetch[0]).values():
        run_numbers = [
            i
            for i, (_, run) in enumerate(groupby(history, lambda fetch: fetch[3]), 1)
            for _ in run
        ]
        ids = [fetch[2] for fetch in history]
        times = [fetch[1] for fetch in history]
        expected += zip(ids, [None, *ids], [*times[1:], None], run_numbers)
    ordered = timelines.sequence_observations(
        spark.createDataFrame(fetches + fetches[::3], FETCH_SCHEMA), "key", ["value"]
    )
    assert_same_rows(
        ordered.select("fetch_id", "previous.fetch_id", "next_at", "run_no"), expected
    )


@pytest.mark.usefixtures("crowding")
def test_as_of_join_uses_latest_state_at_or_before_event(spark, draw):
    events = _fetches(draw, "aaabcd")
    states = _fetches(draw, "a" * 40 + "bbce", 1000)
    expected = [
        (
            fetch_id,
            max(
                (s[1:3] for s in states if s[0] == key and s[1] <= time),
                default=(None, None),
            )[1],
        )
        for key, time, fetch_id, _ in events
        if key != "d"
    ]
    input_dfs = spark.createDataFrame(events * 2, FETCH_SCHEMA), spark.createDataFrame(
        states, FETCH_SCHEMA
    )
    joined = timelines.join_as_of(*input_dfs, "key", "state")
    assert_same_rows(joined.select("fetch_id", "state.fetch_id"), expected)


def test_connected_components_handles_long_chains_stars_and_isolated_nodes(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 40)
    nodes = draw.sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:300]
    random_graph = nodes[300:399]
    isolated = nodes[399:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (isolated[0], None),
    ]
    edges += [
        (node, draw.choice(random_graph[:i]))
        for i, node in enumerate(random_graph)
        if i
        for _ in range(2)
    ]
    actual = graphs.connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "a int, b int"),
    )
    assert_same_rows(
        actual,
        [
            (node, min(comp))
            for comp in (chain, star, random_graph, isolated)
            for node in comp
        ],
    )


def test_chain_ends_resolves_long_chains_and_returns_null_for_cycles(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (100, 100),
        (101, 102),
        (102, 103),
        (103, 101),
        (104, 101),
    ]
    expected = [
        (node, 0, node) if node < 100 else (node, None, None) for node, _ in edges
    ]
    assert_same_rows(
        graphs.chain_ends(spark.createDataFrame(edges, "node int, next int")), expected
    )


def test_breadth_first_search_does_not_revisit_nodes(spark):
    path = "abcdefghijk"
    edges = [
        *zip(path, path[1:]),
        *((node, "b") for node in path),
        ("A", "B"),
        ("B", "c"),
        ("x", "a"),
    ]
    roots = spark.createDataFrame([("a",), ("A",)], "node string")
    visited = graphs.breadth_first_search(
        spark.createDataFrame(edges, "source string, target string"), roots
    )
    expected = {node: (depth, path[depth - 1]) for depth, node in enumerate(path)}
    expected |= {"a": (0, None), "A": (0, None), "B": (1, "A"), "c": (2, "B")}
    assert_same_rows(
        visited,
        [(node, *depth_and_parent) for node, depth_and_parent in expected.items()],
    )


def _word_sets(rng, count):
    """Generate random sets of 1 to about 150 words, many of them near-duplicates."""
    sets = []
    while len(sets) < count:
        size = rng.choice([1, 2, 3, 4, 6, 9, 19, 21, 30, 78, 82, 120])
        words = [f"w{number}" for number in rng.sample(range(3 * size + 5), size)]
        for _ in range(4):
            subset = rng.sample(words, rng.randint((size + 1) // 2, size))
            sets.append(
                {
                    *subset,
                    *(
                        f"w{rng.randrange(2000)}"
                        for _ in range(rng.randrange(size // 4 + 2))
                    ),
                }
            )
    return rng.sample(sets, count)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, draw, threshold):
    sets = list(enumerate(_word_sets(draw, 300)))
    df = spark.createDataFrame(
        [(set_id, list(words)) for set_id, words in sets],
        "id bigint, words array<string>",
    )
    expected = [
        (i, j, _jaccard(a, b))
        for (i, a), (j, b) in combinations(sets, 2)
        if _jaccard(a, b) >= threshold
    ]
    assert len(expected) > 50
    assert_same_rows(similarity.find_similar_pairs(df, threshold), expected)


def test_best_matches_count_ties_including_near_duplicate_groups(spark, draw):
    sets = _word_sets(draw, 400)
    queries = (
        sets[:200]
        + [{"a", "b", "c", "d", f"q{number}"} for number in range(30)]
        + [set(), {"e"}]
    )
    candidates = (
        sets[200:]
        + [{"a", "b", "c", "d", f"c{number}"} for number in range(30)]
        + [set(), {"e"}, {"e"}]
    )
    expected = []
    for number, query in enumerate(queries):
        scores = [
            _jaccard(query, candidate) if query else 0 for candidate in candidates
        ]
        if max(scores) >= 0.6:
            expected.append(
                (
                    number,
                    max(scores),
                    scores.index(max(scores)),
                    scores.count(max(scores)),
                )
            )
    matches = similarity.find_best_matches(
        spark.createDataFrame(
            list(enumerate(map(list, queries))), "number int, words array<string>"
        ),
        spark.createDataFrame(
            list(enumerate(map(list, candidates))), "label int, words array<string>"
        ),
        0.6,
    )
    assert_same_rows(
        matches.select("number", "similarity", "label", "n_best"), expected
    )


def test_large_group_of_similar_names_avoids_all_pairs_comparison(spark):
    def make_names(*extra_words):
        common_words = lit(
            ["replacement", "hardware", "kit", "steel", "front", "left", *extra_words]
        )
        return spark.range(100_000).withColumn(
            "words", array_append(common_words, col("id").cast("string"))
        )

    matches = similarity.find_best_matches(
        make_names("sale"), make_names().withColumnRenamed("id", "label"), 0.6
    )
    assert (
        matches.where("id = label and n_best = 1 and similarity = 7 / 8").count()
        == 100_000
    )


def test_short_sets_are_pruned_to_best_pairs_before_verification(
    spark, draw, monkeypatch
):
    sets = [set(draw.sample("abcdefghijklm", 8)) for _ in range(300)]
    df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "label int, words array<string>"
    )
    scores = [
        [_jaccard(query, candidate) for candidate in sets[50:]] for query in sets[:50]
    ]
    expected = [
        (n, max(row), row.count(max(row)))
        for n, row in enumerate(scores)
        if max(row) >= 0.6
    ]
    captured, original = [], similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda pairs, *args: captured.append(pairs) or original(pairs, *args),
    )
    matches = similarity.find_best_matches(
        df.where("label < 50").toDF("number", "words"), df.where("label >= 50"), 0.6
    )
    assert_same_rows(matches.select("number", "similarity", "n_best"), expected)
    assert captured[0].distinct().count() <= sum(n_best for _, _, n_best in expected)


def test_finds_all_code_pairs_at_edit_distance_one(spark):
    codes = [
        "".join(letters)
        for length in range(6)
        for letters in product("AB", repeat=length)
    ]
    df = spark.createDataFrame([(code,) for code in codes * 2], "code string")
    expected = [pair for pair in product(codes, codes) if is_one_edit(*pair)]
    assert_same_rows(similarity.find_single_edit_pairs(df, df), expected)


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    urls = spark.range(400_000).select("id", concat(lit("url "), "id").alias("url"))
    bloom_filter = write_table(
        sketches.build_bloom_filter(urls.where("id < 300000"), "url"), str(tmp_path)
    )
    min_id, n_new = (
        sketches.filter_definitely_new(urls, "url", bloom_filter)
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert min_id >= 300_000 and n_new > 99_700
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 4 * 300_000


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, total = col("id"), 1_000_000
    value = (
        when(row_id % 1000 == 0, -1)
        .when(row_id < 1002, -2)
        .when(row_id % 2003 == 1, -3)
        .otherwise(row_id)
    )
    urls = spark.range(total).select(value.cast("string").alias("url"))
    frequent = sketches.find_frequent_values(urls, "url", 1000).collect()
    assert {row.url for row in frequent} == {"-1", "-2"}
    assert all(1000 <= row.n_rows <= 1500 and row.n_total == total for row in frequent)


def test_area_under_curve_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.7)],
        "label boolean, score double",
    )
    assert area_under_curve(df, "label", "score").collect() == [(2, 2, 2.5 / 4)]
