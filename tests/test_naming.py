import random

from pyspark.sql.functions import lit, spark_partition_id

from pricelens.operators.counting import find_duplicate_keys, with_running_sum
from pricelens.operators.naming import number_duplicate_names, qualify_duplicate_names
from pricelens.plans.price_list.distinct_names import distinct_product_names
from tests.brute_force.shop import make_names_unique
from tests.small_shop import Shop


def test_numeric_suffixes_avoid_collisions_with_existing_names(spark):
    rng = random.Random(1)
    suffixes = [
        "",
        "",
        "",
        "",
        " (1)",
        " (2)",
        " (3)",
        " (7)",
        " (02)",
        " (2) (2)",
        " (40)",
        f" ({10**30})",
        "(4)",
    ]
    names = [
        rng.choice(["Pad", "pad", "", "a\nb"]) + rng.choice(suffixes)
        for _ in range(600)
    ] + [None] * 2
    rows = [(5000 * (i - 100), name) for i, name in enumerate(names)]
    numbered_df = number_duplicate_names(
        spark.createDataFrame(rows, "line_no long, name string"), "line_no"
    )
    assert [name for _, name in sorted(numbered_df.collect())] == make_names_unique(
        names
    )


def test_running_sum_for_single_key_spans_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sums_df = with_running_sum(
        session.range(600_000).withColumn("key", lit("x")),
        ["key"],
        ["id"],
        lit(2),
        "total",
    )
    partition_counts = (
        sums_df.where("total = 2 * (id + 1)")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 600_000
        and len(partition_counts) > 3
    )


def test_qualifiers_are_appended_only_when_they_disambiguate(spark):
    cases = [
        ("Pad", "1", "Acme", "Pad - 1"),
        ("Pad", "2", "Acme", "Pad - 2 - Acme"),
        ("Pad", "2", "Bolt", "Pad - 2 - Bolt"),
        ("Pad", None, "Acme", "Pad"),
        ("Pad - 1", "9", "Acme", "Pad - 1 - 9"),
        ("Disc", "7", "Acme", "Disc - Acme"),
        ("Disc", "7", "", "Disc"),
        ("Clip", "5", "Acme", "Clip"),
        ("Clip", "5", "Acme", "Clip"),
        (None, "1", "Acme", None),
        (None, "2", "Acme", None),
    ]
    input_df = spark.createDataFrame(
        cases, "name string, sku string, brand string, expected string"
    )
    rows = qualify_duplicate_names(input_df, ["sku", "brand"], " - ").collect()
    assert len(rows) == len(cases) and [row.name for row in rows] == [
        row.expected for row in rows
    ]


def test_distinct_product_names_leaves_no_duplicates(spark, tmp_path):
    shop = Shop()
    for description, sku in [("Pad", "1")] * 3 + [
        ("Pad (2)", None),
        ("Pad", None),
        ("Pad - 1", ""),
        ("Pad", ""),
    ]:
        shop.price_line("Acme", sku, description)
    named_df = distinct_product_names(spark, shop.write(tmp_path))
    assert (
        named_df.dropna(subset=["modified_name"]).count() == 7
        and find_duplicate_keys(named_df, ["modified_name"]).isEmpty()
    )
