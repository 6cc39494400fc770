"""Train and apply a product matching model on identifier, name and price features, using staff verdicts as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    exists,
    exp,
    inline,
    levenshtein,
    lit,
    log,
    nanvl,
    rint,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricelens.functions.text import (
    ColumnOrName,
    amount,
    plain_code,
    positive_or_null,
    jaccard_similarity,
    words,
)
from pricelens.operators.evaluation import SCORE_DECIMALS, area_under_curve, is_held_out
from pricelens.operators.picking import get_last_per_key
from pricelens.plans.current_rows import get_latest_price_entries
from pricelens.plans.matching.hits import IDENTIFIER_COLUMNS, PAIR_KEY, SkuSearch
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import ITEM_SITE
from pricelens.sources.tables import Inputs, Tables

FEATURES = (
    "same_code",
    "near_code",
    "other_codes",
    "name_similarity",
    "name_contained",
    "price_closeness",
    "name_unknown",
    "price_unknown",
)

# Unambiguous examples added to the training data so that the model is usable with few or no verdicts.
_SEED_EXAMPLES = (
    (
        True,
        {
            "same_code": 1,
            "name_similarity": 1,
            "name_contained": 1,
            "price_closeness": 1,
        },
    ),
    (True, {"same_code": 1, "name_unknown": 1, "price_unknown": 1}),
    (True, {"name_similarity": 1, "name_contained": 1, "price_closeness": 1}),
    (False, {"other_codes": 1, "name_similarity": 0.5, "price_closeness": 1}),
    (False, {"other_codes": 1}),
    (False, {"name_unknown": 1, "price_unknown": 1}),
)
# L2 regularization strength. It is divided by the example count, so it weakens as verdicts accumulate.
_REGULARIZATION = 0.2
# Quantization steps per feature. Only two features are continuous, which limits the number of grid cells.
_GRID_STEPS = 50


def match_attributes(identifiers: Column, name: ColumnOrName, price: Column) -> Column:
    """Build a struct of a record's match attributes: normalized identifier ``codes``, name ``words`` and ``price``.

    The words are stored as a sorted, space-separated string, which is much smaller to shuffle than an array.
    """
    return struct(
        array_distinct(
            array_compact(transform(identifiers, lambda text: plain_code(text)))
        ).alias("codes"),
        concat_ws(" ", sort_array(words(name))).alias("words"),
        positive_or_null(price.cast("double")).alias("price"),
    )


def word_list(attributes: Column) -> Column:
    """Split the ``words`` field of a match attributes struct into an array."""
    return array_remove(split(attributes["words"], " "), "")


def both_have_words(known: Column, other: Column) -> Column:
    """Return whether ``words`` is non-empty in both match attributes structs."""
    return (known["words"] != "") & (other["words"] != "")


def line_match_attributes() -> Column:
    """Build the match attributes of a price-list line."""
    return match_attributes(array("oemsku"), "description", col("list_price"))


def item_match_attributes() -> Column:
    """Build the match attributes of a competitor's item page."""
    return match_attributes(
        array(*IDENTIFIER_COLUMNS), "item_title", amount("item_price")
    )


def compute_pair_features(known: Column, other: Column) -> Column:
    """Compute the ``FEATURES`` array from two match attributes structs. Each feature ranges from 0 to 1."""
    same_code = arrays_overlap(known["codes"], other["codes"])
    near_code = exists(
        known["codes"],
        lambda a: exists(other["codes"], lambda b: levenshtein(a, b, 1) == 1),
    )
    both_have_names = both_have_words(known, other)
    known_words = word_list(known)
    other_words = word_list(other)
    price_ratio = nanvl(exp(-F.abs(log(known["price"] / other["price"]))), lit(0.0))
    features = {
        "same_code": same_code,
        "near_code": ~same_code & near_code,
        "other_codes": when(
            ~same_code & (array_size(known["codes"]) > 0),
            array_size(other["codes"]) / 2,
        ),
        "name_similarity": jaccard_similarity(known_words, other_words),
        "name_contained": both_have_names
        & (array_size(array_except(other_words, known_words)) == 0),
        "price_closeness": price_ratio,
        "name_unknown": ~both_have_names,
        "price_unknown": price_ratio.isNull(),
    }
    return array(
        *(coalesce(features[name].cast("double"), lit(0.0)) for name in FEATURES)
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each SKU-item pair, with its ``review_id``."""
    verdicts = reviews.dropna(subset=["same_product"]).withColumnRenamed(
        "same_product", "verdict"
    )
    return get_last_per_key(verdicts, PAIR_KEY, "review_id")


def search_price_entries(tables: Tables, site: str) -> SkuSearch:
    """Search for each price-list entry, keeping its ``line_no`` and its match attributes as ``known``."""
    entries = get_latest_price_entries(tables.read("price_list")).select(
        "oemsku", "line_no", line_match_attributes().alias("known")
    )
    return SkuSearch(
        entries,
        tables.rival_log(),
        tables.sites().named(site),
        "item_title",
        "item_price",
    )


def build_labelled_hits(search: SkuSearch, reviews: DataFrame) -> DataFrame:
    """Return each hit with its features in ``evidence`` and, where available, its ``verdict`` and ``review_id``."""
    hits = search.hits.withColumn("other", item_match_attributes())
    pair_features = hits.select(
        *PAIR_KEY,
        "line_no",
        compute_pair_features(col("known"), col("other")).alias("evidence"),
    )
    return materialize(
        pair_features.join(get_latest_verdicts(reviews), PAIR_KEY, "left")
    )


def train_matcher(labelled_pairs: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``verdict`` from ``evidence``. Rows without a verdict are ignored.

    Features are quantized to a fixed grid, and the model is fitted on the cells, weighted by count and
    sorted deterministically. This takes one pass over the pairs and makes the weights reproducible.
    """
    seed_examples = [
        struct(
            lit(verdict), lit([float(feature_values.get(name, 0)) for name in FEATURES])
        )
        for verdict, feature_values in _SEED_EXAMPLES
    ]
    examples = labelled_pairs.select("verdict", "evidence").dropna()
    examples = examples.union(
        labelled_pairs.sparkSession.range(1, numPartitions=1).select(
            inline(array(*seed_examples))
        )
    )
    quantized = transform(
        "evidence", lambda feature: rint(feature * _GRID_STEPS) / _GRID_STEPS
    )
    cell_counts = examples.groupBy(
        col("verdict").cast("double").alias("label"), quantized.alias("evidence")
    ).count()
    training_df = materialize(
        cell_counts.repartition(1).sortWithinPartitions("label", "evidence")
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION / examples.count()
    )
    return estimator.fit(
        training_df.withColumn("features", array_to_vector(col("evidence")))
    )


def with_score(pairs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace each pair's ``evidence`` with ``score``, the predicted match probability."""
    scored = model.transform(
        pairs.withColumn("features", array_to_vector(col("evidence")))
    )
    score = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return scored.select(*pairs.columns, score.alias("score")).drop("evidence")


def match_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    site: str = ITEM_SITE,
) -> DataFrame:
    """Predict the match probability of each search hit using a model trained on staff verdicts.

    Holds out 20% of the verdicts. Writes the model to ``match_model`` and its AUC on the held-out pairs
    to ``match_quality``.
    """
    tables = Tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    hits = build_labelled_hits(
        search_price_entries(tables, site), tables.read("match_reviews")
    )
    pairs = hits.select(
        *PAIR_KEY, "verdict", is_held_out("review_id").alias("held_out"), "evidence"
    )
    train_matcher(pairs.where("not held_out")).write().overwrite().save(
        f"{output}/match_model"
    )
    scored = with_score(pairs, LogisticRegressionModel.load(f"{output}/match_model"))
    write_table(
        area_under_curve(scored.where("held_out"), "verdict", "score"),
        f"{output}/match_quality",
    )
    return scored
