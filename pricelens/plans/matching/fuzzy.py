"""Matching without site search, using identifier edit distance, title similarity and part-number clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    struct,
    when,
)

from pricelens.functions.text import amount, code, positive_or_null, strip, words
from pricelens.operators.counting import with_group_size
from pricelens.operators.graphs import connected_components
from pricelens.operators.joins import skew_join
from pricelens.operators.similarity import find_best_matches, find_single_edit_pairs
from pricelens.plans.matching.hits import IDENTIFIER_COLUMNS
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import Inputs, Tables

# Shorter codes are often one edit apart by chance.
MIN_TYPO_CODE_LENGTH = 6


def sku_typo_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find competitor items whose part number is one edit away from a price-list SKU.

    The comparison is case-insensitive and ignores non-alphanumeric characters.
    """
    tables = Tables(spark, inputs)
    has_min_length = length("code") >= MIN_TYPO_CODE_LENGTH
    skus = (
        tables.read("price_list")
        .select("oemsku", code("oemsku").alias("code"))
        .where(has_min_length)
        .distinct()
    )
    pages = tables.rival_log().current_pages("part_no")
    items = materialize(
        pages.select("url", "part_no", code("part_no").alias("code")).where(
            has_min_length
        )
    )
    candidate_pairs = find_single_edit_pairs(skus, items).join(
        skus, col("left_code") == col("code")
    )
    skus_by_item_code = candidate_pairs.select(
        "oemsku", col("right_code").alias("code")
    )
    return skew_join(items, skus_by_item_code, ["code"]).select(
        "oemsku", "url", "part_no"
    )


def title_match(
    spark: SparkSession, inputs: Inputs, *, min_similarity: float = 0.6
) -> DataFrame:
    """Match each competitor item to the price-list line whose description is most similar to its title.

    Uses Jaccard similarity on word sets. ``n_best`` counts the lines tied for the best score; the first is selected.
    """
    tables = Tables(spark, inputs)
    lines = tables.read("price_list").select(
        struct("line_no", "oemsku").alias("label"), words("description").alias("words")
    )
    pages = tables.rival_log().current_pages("item_title").dropna(subset=["item_title"])
    titles = pages.select("url", words("item_title").alias("words"))
    return find_best_matches(titles, lines, min_similarity).select(
        "url", "label.*", "similarity", "n_best"
    )


def _normalize_identifiers(pages: DataFrame) -> DataFrame:
    """Normalize identifiers to codes, nulling those without a digit and dropping pages with no code."""
    codes = {
        name: when(col(name).rlike("[0-9]"), code(name)) for name in IDENTIFIER_COLUMNS
    }
    return pages.withColumns(codes).dropna(how="all", subset=list(IDENTIFIER_COLUMNS))


def _cluster_codes(items: DataFrame) -> DataFrame:
    """Map each item ``code`` to the ``cluster_code`` of its connected component."""
    nodes = (
        items.select(explode(array(*IDENTIFIER_COLUMNS)).alias("node"))
        .dropna()
        .distinct()
    )
    return materialize(
        connected_components(nodes, items.select(*IDENTIFIER_COLUMNS)).toDF(
            "code", "cluster_code"
        )
    )


def part_number_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster part numbers and SKUs that co-occur on item pages, transitively across revisions.

    Placeholders without a digit, such as ``N/A``, are ignored.
    """
    pages = Tables(spark, inputs).rival_log().current_pages(*IDENTIFIER_COLUMNS)
    members = _cluster_codes(
        materialize(_normalize_identifiers(pages.select(*IDENTIFIER_COLUMNS)))
    )
    return with_group_size(members, "cluster_code", "cluster_size")


def competitor_range_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find competitor products that the shop does not carry, each with its cheapest listing.

    All revisions count as one product, and the shop carries it if it has any of their identifiers.
    """
    tables = Tables(spark, inputs)
    pages = tables.rival_log().current_pages(
        *IDENTIFIER_COLUMNS, "item_title", "item_price"
    )
    price = positive_or_null(amount("item_price"))
    listing = struct(
        price.isNull(),
        price.alias("lowest_price"),
        "url",
        strip("item_title").alias("item_title"),
    )
    items = materialize(
        _normalize_identifiers(
            pages.select(*IDENTIFIER_COLUMNS, listing.alias("listing"))
        )
    )
    clusters = _cluster_codes(items)

    shop_skus = (
        tables.read("price_list")
        .select("oemsku")
        .union(tables.read("product_rows").select("product_number"))
    )
    carried_clusters = clusters.join(
        shop_skus.select(code("oemsku").alias("code")).distinct(), "code", "left_semi"
    )
    return (
        skew_join(
            items.withColumn("code", coalesce(*IDENTIFIER_COLUMNS)), clusters, ["code"]
        )
        .groupBy("cluster_code")
        .agg(count("*").alias("n_items"), F.min("listing").alias("cheapest"))
        .join(
            carried_clusters.select("cluster_code").distinct(),
            "cluster_code",
            "left_anti",
        )
        .select(
            "cluster_code",
            "n_items",
            "cheapest.lowest_price",
            "cheapest.url",
            "cheapest.item_title",
        )
    )
