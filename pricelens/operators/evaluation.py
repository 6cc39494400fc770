"""Holdout splitting and model evaluation."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least, when

HOLDOUT_MODULUS = 5

# Scores are rounded because their low-order bits depend on task completion order.
SCORE_DECIMALS = 6


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the holdout (test) set, based on its id. False for a null id."""
    return (col(id_col) % HOLDOUT_MODULUS).eqNullSafe(0)


def area_under_curve(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return a single row with the class counts ``n_true`` and ``n_false`` and the ROC ``auc``.

    Tied scores get half credit. ``auc`` is null unless both classes are present.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    auc = evaluator.evaluate(df.select(score_col, col(label_col).cast("double")))
    class_counts = df.agg(
        count_if(label_col).alias("n_true"), count_if(~col(label_col)).alias("n_false")
    )
    return class_counts.withColumn("auc", when(least("n_true", "n_false") > 0, auc))
