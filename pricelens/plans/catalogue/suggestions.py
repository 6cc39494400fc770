"""Category suggestions based on product names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    when,
)

from pricelens.functions.text import words
from pricelens.operators.evaluation import SCORE_DECIMALS, is_held_out
from pricelens.operators.joins import skew_join
from pricelens.plans.catalogue.discovery import UNDIVIDED_CATEGORY
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import Inputs, Tables

_SMOOTHING = 0.5
# Sentinel token appended to every product name, so its count is the number of names in each category.
_ALL_NAMES_TOKEN = ""


def _explode_name_words() -> Column:
    return explode(array_append(words("product_name"), _ALL_NAMES_TOKEN)).alias("word")


def train_category_model(labelled_products: DataFrame) -> DataFrame:
    """Train a naive Bayes model: a table of how many names (``n``) in each ``category_name`` contain each ``word``."""
    return (
        labelled_products.select("category_name", _explode_name_words())
        .groupBy("word", "category_name")
        .agg(count("*").alias("n"))
    )


def suggest_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely category for each ``product_name`` and its probability, or nulls if the model is empty.

    Each in-vocabulary word incurs a category's smoothed zero-count penalty, which is partly offset when the
    (word, category) pair is in the model. This keeps the join sparse, as only those pairs are needed.
    """
    vocabulary_size = model.select("word").distinct().count()
    category_terms = model.groupBy("category_name").agg(
        lit(_ALL_NAMES_TOKEN).alias("word"),
        log(F.max("n")).alias("gain"),
        log(F.sum("n") / _SMOOTHING + vocabulary_size).alias("cost"),
    )
    word_terms = model.where(col("word") != _ALL_NAMES_TOKEN).withColumn(
        "gain", log1p(col("n") / _SMOOTHING)
    )
    terms_by_word = (
        category_terms.unionByName(word_terms, allowMissingColumns=True)
        .groupBy("word")
        .agg(collect_list(struct("category_name", "gain", "cost")).alias("terms"))
    )
    name_tokens = materialize(
        products.select("product_name")
        .distinct()
        .select("product_name", _explode_name_words())
    )
    name_window = Window.partitionBy("product_name")
    log_score = F.round(
        col("gain") - (F.sum("n_words").over(name_window) - 1) * col("cost"),
        SCORE_DECIMALS + 3,
    )
    suggestions = (
        skew_join(name_tokens, terms_by_word, ["word"])
        .select("product_name", posexplode("terms").alias("index", "term"))
        .groupBy("product_name", "term.category_name")
        .agg(F.sum("term.gain"), F.max("term.cost"), count_if(col("index") == 0))
        .toDF("product_name", "category_name", "gain", "cost", "n_words")
        .withColumn("score", log_score)
        .withColumn("shortfall", F.max("score").over(name_window) - col("score"))
        .groupBy("product_name")
        .agg(
            F.min(when(col("shortfall") == 0, col("category_name"))).alias(
                "suggested_category"
            ),
            F.round(1 / F.sum(exp(-col("shortfall"))), SCORE_DECIMALS).alias(
                "confidence"
            ),
        )
    )
    return skew_join(products, suggestions, ["product_name"], "left")


def category_suggestion(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Train a classifier on product names and suggest a category for products in Other or without a category.

    A fifth of the labelled products is held out and also scored. Writes the model to ``category_model``
    and its holdout accuracy to ``category_accuracy``.
    """
    output = resolve_output_folder(spark, output)
    is_labelled = coalesce(col("category_name") != UNDIVIDED_CATEGORY, lit(False))
    named_products = (
        Tables(spark, inputs)
        .read("catalogue_rows")
        .drop("sub_category", "url")
        .dropna(subset=["product_name"])
    )
    products = named_products.withColumn(
        "held_out", is_labelled & is_held_out("line_no")
    )
    is_training = is_labelled & ~col("held_out")
    model = write_table(
        train_category_model(products.where(is_training)), f"{output}/category_model"
    )
    suggestions = materialize(suggest_categories(products.where(~is_training), model))

    is_correct = col("suggested_category") == col("category_name")
    metrics = [
        count("*").alias("n_held_out"),
        avg(is_correct.cast("double")).alias("accuracy"),
    ]
    write_table(
        suggestions.where("held_out").agg(*metrics), f"{output}/category_accuracy"
    )
    return suggestions.select(
        "line_no", "product_name", "held_out", "suggested_category", "confidence"
    )
