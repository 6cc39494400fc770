"""Entity resolution: merge price-list lines, shop products and competitor items into one master record per product.

Records are never compared pairwise within a block. Each is scored against a few candidate leaders
(from its codes, its name and the searches that returned it) and linked only to the highest-scoring one.
The links form trees, so an item that appears in many searches cannot merge unrelated products.

Record IDs are long (mostly URLs), so pairs and links reference records by ``record_no`` in a materialized table.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from pricelens.functions.text import amount, jaccard_similarity
from pricelens.functions.urls import product_number
from pricelens.operators.graphs import chain_ends
from pricelens.operators.joins import find_hot_keys, is_hot_key, skew_join
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.current_rows import (
    get_latest_price_entries,
    get_latest_product_records,
)
from pricelens.plans.matching import scoring
from pricelens.plans.matching.hits import IDENTIFIER_COLUMNS
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import ITEM_SITE
from pricelens.sources.tables import Inputs, Tables

PRICE_LIST = "price_list"
SHOP = "shop"
COMPETITOR = "competitor"

# Staff verdicts are occasionally wrong, so a verdict only multiplies or divides a link's odds by this factor.
_VERDICT_ODDS = 10.0

# Identifiers can be reused or collide. A shared identifier is ignored if name similarity is below the minimum
# and the price ratio exceeds the maximum.
_MIN_NAME_SIMILARITY = 0.2
_MAX_PRICE_RATIO = 1.5


def _record_id(source: str, key: str) -> Column:
    return concat(lit(f"{source}:"), col(key).cast("string"))


def union_source_records(
    price_list: DataFrame, product_rows: DataFrame, items: DataFrame
) -> DataFrame:
    """Union the three sources into a materialized table with a common schema and a unique ``record_no``."""

    def to_common_schema(
        df: DataFrame,
        source: str,
        key: str,
        sku: Column,
        name_col: str,
        attributes: Column,
    ) -> DataFrame:
        optional_columns = [
            column for column in ("brand", "line_no") if column in df.columns
        ]
        detail_columns = [
            sku.alias("sku"),
            col(name_col).alias("name"),
            attributes.alias("traits"),
            *optional_columns,
        ]
        return df.select(
            _record_id(source, key).alias("record_id"),
            lit(source).alias("source"),
            *detail_columns,
        )

    # Prefer the product number in the URL, since the stored one may have been altered by a spreadsheet.
    shop_sku = coalesce(nullif(product_number("url"), lit("")), "product_number")
    shop_attributes = scoring.match_attributes(
        array(shop_sku), "product_name", amount("our_price")
    )
    source_dfs = [
        to_common_schema(
            price_list,
            PRICE_LIST,
            "line_no",
            col("oemsku"),
            "description",
            scoring.line_match_attributes(),
        ),
        to_common_schema(
            get_latest_product_records(product_rows),
            SHOP,
            "url",
            shop_sku,
            "product_name",
            shop_attributes,
        ),
        to_common_schema(
            items,
            COMPETITOR,
            "url",
            coalesce(*IDENTIFIER_COLUMNS),
            "item_title",
            scoring.item_match_attributes(),
        ),
    ]
    is_competitor, has_no_code, is_shop = (
        flag.cast("int")
        for flag in (
            col("source") == COMPETITOR,
            array_size("traits.codes") == 0,
            col("source") == SHOP,
        )
    )
    derived_columns = {
        "tier": 4 * is_competitor + 2 * has_no_code + is_shop,
        "record_no": monotonically_increasing_id(),
    }
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return materialize(records.withColumns(derived_columns))


def _leader_rank() -> Column:
    """Return the sort key for choosing a product's leader record. Lower values take priority."""
    return struct("tier", (-col("line_no")).alias("age"), "record_id")


def _find_candidate_leaders(records: DataFrame) -> DataFrame:
    """Pair each record with the ``leader_no`` of each of its blocks, keyed by code, name, or name and price.

    A name shared by several of the shop's own SKUs is ambiguous and yields no candidates.
    Most blocks are shuffled once, into a single task. Only skewed blocks are aggregated and joined back.
    """
    name = nullif(col("traits.words"), lit(""))
    name_keys = array(
        concat(lit("name "), name),
        concat(col("traits.price").cast("string"), lit(" "), name),
    )
    own_code = when(col("source") != COMPETITOR, get("traits.codes", 0)).alias(
        "own_code"
    )
    blocking_key = explode(concat("traits.codes", array_compact(name_keys))).alias(
        "block"
    )
    members = records.select(
        "record_no", "tier", "line_no", "record_id", own_code, blocking_key
    )
    hot_keys = find_hot_keys(members, ["block"])
    is_skewed = is_hot_key(["block"], hot_keys) if hot_keys else lit(False)

    def select_leader(
        min_code: Column, max_code: Column, best_record_no: Column
    ) -> Column:
        return when(min_code.eqNullSafe(max_code), best_record_no).alias("leader_no")

    block_aggs = (
        F.min("own_code"),
        F.max("own_code"),
        min_by("record_no", _leader_rank()),
    )
    window_leader = select_leader(
        *(agg.over(Window.partitionBy("block")) for agg in block_aggs)
    )
    skewed_members = members.where(is_skewed)
    leaders = skewed_members.groupBy("block").agg(select_leader(*block_aggs))
    skewed_pairs = skew_join(
        skewed_members.select("record_no", "block"), leaders, ["block"], hot=hot_keys
    ).drop("block")
    return (
        members.where(~is_skewed)
        .select("record_no", window_leader)
        .union(skewed_pairs)
        .dropna()
    )


def _numbered(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Map each candidate pair's ``record_id`` to ``record_no`` and its price-list ``line_no`` to ``leader_no``."""
    lines = records.where(col("source") == PRICE_LIST).select(
        "line_no", col("record_no").alias("leader_no")
    )
    with_record_no = skew_join(
        candidates, records.select("record_id", "record_no"), ["record_id"]
    ).drop("record_id")
    return skew_join(
        with_record_no, lines, ["line_no"], hot=find_hot_keys(candidates, ["line_no"])
    ).drop("line_no")


def _has_match_conflict(known: Column, other: Column) -> Column:
    """Return whether two records have a conflict that rules out a match, regardless of their score."""
    # Competitors use their own identifiers, but within the shop different identifiers mean different products.
    codes_differ = (col("source") != COMPETITOR) & (
        get(known["codes"], 0) != get(other["codes"], 0)
    )
    names_differ = (
        jaccard_similarity(scoring.word_list(known), scoring.word_list(other))
        < _MIN_NAME_SIMILARITY
    )
    both_have_names = scoring.both_have_words(known, other)
    prices_differ = ~(known["price"] / other["price"]).between(
        1 / _MAX_PRICE_RATIO, _MAX_PRICE_RATIO
    )
    return coalesce(
        codes_differ | (both_have_names & names_differ & prices_differ), lit(False)
    )


def select_best_links(
    records: DataFrame, candidates: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Score the candidates (``record_no``, ``leader_no``, ``verdict``) and return each record's best link and ``score``."""
    non_self_pairs = candidates.where("record_no != leader_no")
    pairs = materialize(
        non_self_pairs.groupBy("record_no", "leader_no").agg(
            F.max("verdict").alias("verdict")
        )
    )
    followers = records.select("record_no", "source", col("traits").alias("other"))
    leaders = records.select("record_no", "record_id", "traits").toDF(
        "leader_no", "leader_id", "known"
    )
    with_follower = skew_join(pairs, followers, ["record_no"])
    pair_attributes = skew_join(
        with_follower, leaders, ["leader_no"], hot=find_hot_keys(pairs, ["leader_no"])
    )
    known, other = col("known"), col("other")
    pair_features = pair_attributes.where(~_has_match_conflict(known, other)).select(
        *pairs.columns,
        "leader_id",
        scoring.compute_pair_features(known, other).alias("evidence"),
    )
    score = col("score")
    odds_ratio = (
        when(col("verdict"), _VERDICT_ODDS)
        .when(~col("verdict"), 1 / _VERDICT_ODDS)
        .otherwise(1.0)
    )
    scored = scoring.with_score(pair_features, model).withColumn(
        "score", score * odds_ratio / (score * odds_ratio + 1 - score)
    )
    return get_last_per_key(
        scored.drop("verdict"), ["record_no"], "score", "leader_id"
    ).drop("leader_id")


def master_records(members: DataFrame) -> DataFrame:
    """Return one row per ``master_id``, taking each text field and the list price from the best-ranked member that has it."""

    def first_non_empty(value: Column) -> Column:
        return min_by(value, when(value != "", _leader_rank()))

    def get_source_price(source: str) -> Column:
        return when(col("source") == source, col("price"))

    count_sources = {
        "n_lines": PRICE_LIST,
        "n_shop_products": SHOP,
        "n_competitor_items": COMPETITOR,
    }
    return members.groupBy("master_id").agg(
        *(first_non_empty(col(name)).alias(name) for name in ("brand", "sku", "name")),
        min_by(
            get_source_price(PRICE_LIST),
            when(get_source_price(PRICE_LIST) > 0, _leader_rank()),
        ).alias("list_price"),
        F.min(get_source_price(SHOP)).alias("shop_price"),
        F.min(get_source_price(COMPETITOR)).alias("competitor_price"),
        *(
            count_if(col("source") == source).alias(name)
            for name, source in count_sources.items()
        ),
        F.min("score").alias("weakest_link"),
    )


def product_master_resolution(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = ITEM_SITE,
    min_score: float = 0.5,
) -> DataFrame:
    """Merge price-list lines, shop products and competitor items into one master record per product.

    Links are scored jointly on identifiers, names and prices, with weights learned from staff
    verdicts. Competitor items come from the host of ``site`` and any host that its search results link to.
    Writes ``master_records``, and the record-to-master mapping to ``master_members``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    price_list = tables.read("price_list")
    reviews = tables.read("match_reviews")
    search = scoring.search_price_entries(tables, site)
    hits = scoring.build_labelled_hits(search, reviews)
    items = search.pages.dropna(how="all", subset=["item_title", *IDENTIFIER_COLUMNS])
    records = union_source_records(price_list, tables.read("product_rows"), items)

    lines = get_latest_price_entries(
        price_list.select("line_no", "oemsku")
    ).withColumnRenamed("oemsku", "query_sku")
    link_columns = [_record_id(COMPETITOR, "url").alias("record_id"), "line_no"]
    reviewed_pairs = materialize(
        scoring.get_latest_verdicts(reviews)
        .join(lines, "query_sku")
        .select(*link_columns, "verdict")
    )
    search_candidates = _numbered(
        hits.select(link_columns).unionByName(reviewed_pairs, allowMissingColumns=True),
        records,
    )
    candidates = _find_candidate_leaders(records).unionByName(
        search_candidates, allowMissingColumns=True
    )
    best_links = select_best_links(records, candidates, scoring.train_matcher(hits))
    links = materialize(best_links.where(col("score") >= min_score))

    roots = chain_ends(
        links.select("record_no", "leader_no").toDF("node", "next")
    ).select("node", "end")
    masters = skew_join(
        roots,
        records.select("record_no", "record_id").toDF("end", "master_id"),
        ["end"],
    )
    members = materialize(
        records.withColumn("price", col("traits.price"))
        .join(links.select("record_no", "score"), "record_no", "left")
        .join(
            masters.select(col("node").alias("record_no"), "master_id"),
            "record_no",
            "left",
        )
        .withColumn("master_id", coalesce("master_id", "record_id"))
        .drop("record_no", "traits")
    )
    write_table(
        members.select("master_id", "record_id", "source", "sku", "name", "score"),
        f"{output}/master_members",
    )
    return write_table(master_records(members), f"{output}/master_records")
