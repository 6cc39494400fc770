"""Exact similarity joins that avoid a cross join by comparing only rows that share a rare signature.

Word sets use prefix filtering with multi-word signatures (Wang, Li and Feng, "Can We Beat
the Prefix Filtering?", 2012). With words sorted by ascending frequency, two sets with enough
overlap have their first few shared words in the prefix of both. Those words form the signature.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricelens.operators.joins import skew_join
from pricelens.operators.picking import get_first_per_key, get_last_per_key
from pricelens.sources.scratch import materialize

# (words per signature, min size, max size), where the sizes refer to a pair's smaller set. Longer
# signatures prune more pairs, but produce too many word combinations for long texts.
_SIGNATURE_LENGTHS = ((1, 1, 1), (2, 2, 3), (3, 4, 20), (2, 21, 80), (1, 81, 2**31 - 1))

# At or above this similarity, a pair's overlap is always at least its signature length.
MIN_THRESHOLD = 0.4

# Force a sort-merge join: Spark's size estimate misses that signatures are many times larger than their source table.
_SORT_MERGE_HINT = "merge"

# Approximate upper limit on the number of signatures sorted by one join task.
_SIGNATURES_PER_TASK = 500_000
# Sets up to this size are inlined in their signature rows. Larger sets are not, as the cost is quadratic in set size.
_MAX_INLINE_WORDS = 32

# An encoded word set: the total word count and the sorted ids of the words that can match.
_WORD_SET_COLUMNS = ["size", "word_ids"]


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs (``left_id`` < ``right_id``) of texts (``id``, ``words``) with Jaccard ``similarity`` >= threshold."""
    _validate_threshold(threshold)
    texts = materialize(texts)
    frequencies = (
        texts.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("frequency"))
    )
    word_sets = materialize(
        _encode_word_sets(texts, frequencies.where("frequency > 1"))
    ).withColumn("floor", lit(threshold))
    is_ordered = struct("smaller.size", "smaller.id") < struct(
        "larger.size", "larger.id"
    )
    candidates = _generate_candidate_pairs(word_sets, word_sets, is_ordered).select(
        least("smaller_id", "larger_id").alias("left_id"),
        greatest("smaller_id", "larger_id").alias("right_id"),
    )
    return _verified(candidates, word_sets, word_sets, threshold)


def find_best_matches(
    queries: DataFrame, choices: DataFrame, threshold: float
) -> DataFrame:
    """Match each query (``words`` plus any columns) to the most similar choice (``label``, ``words``) meeting the threshold.

    Adds the best ``similarity``, the number of choices tied for it (``n_best``) and their smallest ``label``.

    Texts with the same encoded word set are grouped and compared once. This covers duplicates as well
    as texts that differ only in words that never occur on the other side.

    The number of pairs above the threshold can be quadratic in the row count, so they are never materialized. The first
    pass computes only each query's maximum similarity, and the second finds the choices that reach it.
    """
    _validate_threshold(threshold)
    query_struct = struct(*(name for name in queries.columns if name != "words")).alias(
        "query"
    )
    combined = queries.select("words", query_struct).unionByName(
        choices, allowMissingColumns=True
    )
    texts = materialize(combined.withColumn("id", monotonically_increasing_id()))
    frequencies = (
        texts.select(
            col("query").isNotNull().alias("is_query"), explode("words").alias("word")
        )
        .groupBy("word")
        .agg(count("*").alias("frequency"), count_if("is_query").alias("in_queries"))
    )
    shared_words = frequencies.where("in_queries between 1 and frequency - 1")
    word_sets = materialize(
        _encode_word_sets(texts, shared_words).join(texts.drop("words"), "id")
    )
    distinct_sets = materialize(
        word_sets.groupBy(*_WORD_SET_COLUMNS).agg(
            F.min("id").alias("id"),
            count("query").alias("n_queries"),
            count("label").alias("n_choices"),
            F.min("label").alias("label"),
        )
    )
    choice_sets = distinct_sets.where("n_choices > 0").withColumn(
        "floor", lit(threshold)
    )
    bounded_queries = materialize(
        _with_similarity_lower_bound(
            distinct_sets.where("n_queries > 0"), choice_sets, threshold
        )
    )
    max_scores = (
        _generate_query_candidates(bounded_queries, choice_sets)
        .groupBy(col("left_id").alias("id"))
        .agg(F.max("known").alias("reached"))
    )
    query_sets = materialize(
        bounded_queries.join(max_scores, "id").select(
            "id", *_WORD_SET_COLUMNS, greatest("floor", "reached").alias("floor")
        )
    )

    matches_by_score = (
        _verified(
            _generate_query_candidates(query_sets, choice_sets).drop("known"),
            query_sets,
            choice_sets,
            threshold,
        )
        .join(
            choice_sets.select(col("id").alias("right_id"), "label", "n_choices"),
            "right_id",
        )
        .groupBy(col("left_id").alias("id"), "similarity")
        .agg(F.min("label").alias("label"), F.sum("n_choices").alias("n_best"))
    )
    best_matches = (
        get_last_per_key(matches_by_score, ["id"], "similarity")
        .join(query_sets.select("id", *_WORD_SET_COLUMNS), "id")
        .drop("id")
    )
    query_rows = word_sets.where(col("query").isNotNull()).select(
        "query.*", *_WORD_SET_COLUMNS
    )
    return skew_join(query_rows, best_matches, _WORD_SET_COLUMNS).drop(
        *_WORD_SET_COLUMNS
    )


def _validate_threshold(threshold: float) -> None:
    if not MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie between {MIN_THRESHOLD} and 1"
        )


def _encode_word_sets(texts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Encode texts (``id``, ``words``) as sets of word ids, assigned in order of ascending ``frequency``.

    Out-of-vocabulary words count towards the set size but never match. Texts with only such words are dropped.
    """
    sorted_words = frequencies.orderBy("frequency", "word")
    vocabulary = materialize(
        sorted_words.select("word", monotonically_increasing_id().alias("word_id"))
    )
    texts_with_size = texts.withColumn("size", array_size("words"))
    return (
        skew_join(
            texts_with_size.select("id", "size", explode("words").alias("word")),
            vocabulary,
            ["word"],
        )
        .groupBy("id", "size")
        .agg(sort_array(collect_list("word_id")).alias("word_ids"))
    )


def _jaccard(left: Column, right: Column) -> Column:
    overlap = array_size(array_intersect(left["word_ids"], right["word_ids"]))
    return overlap / (left["size"] + right["size"] - overlap)


def _with_similarity_lower_bound(
    query_sets: DataFrame, choice_sets: DataFrame, threshold: float
) -> DataFrame:
    """Add ``floor``, a lower bound for pruning choices: the query's similarity to an initial guess, at least the threshold.

    The guess is a choice with the same words, or else with the same rarest word. When many names
    differ only in a model number, this avoids pairing a query with all of them.
    """
    lookup_columns = {"rarest": get("word_ids", 0), "set": struct(*_WORD_SET_COLUMNS)}
    guesses = get_first_per_key(
        choice_sets.withColumns(lookup_columns).select(
            "rarest", col("set").alias("guess")
        ),
        ["rarest"],
        "guess",
    )
    initial_guess = when(col("n_choices") > 0, col("set")).otherwise(col("guess"))
    lower_bound = greatest(_jaccard(col("set"), initial_guess), lit(threshold))
    return skew_join(
        query_sets.withColumns(lookup_columns), guesses, ["rarest"], "left"
    ).select("id", *_WORD_SET_COLUMNS, lower_bound.alias("floor"))


def _generate_query_candidates(
    query_sets: DataFrame, choice_sets: DataFrame
) -> DataFrame:
    """Pair queries (``left_id``) with choices (``right_id``) via :func:`_generate_candidate_pairs` in both size orders."""
    query_smaller = _generate_candidate_pairs(
        query_sets, choice_sets, col("smaller.size") <= col("larger.size")
    )
    choice_smaller = _generate_candidate_pairs(
        choice_sets, query_sets, col("smaller.size") < col("larger.size")
    )
    return query_smaller.toDF("left_id", "right_id", "known").unionByName(
        choice_smaller.toDF("right_id", "left_id", "known")
    )


def _ceil_with_tolerance(word_count: Column) -> Column:
    """Round a word count up, ignoring floating-point error."""
    return F.ceil(word_count - 1e-6).cast("int")


def _generate_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, is_ordered: Column
) -> DataFrame:
    """Return the pairs that share a signature and can still meet both sets' ``floor``. May contain duplicates.

    With a small vocabulary, false positives grow quadratically with the row count. Short sets are therefore compared
    inside the join, so such pairs are never held in memory or shuffled. ``known`` holds the similarity of short sets.
    """
    size, lower_bound = col("size"), col("floor")
    min_overlap = _ceil_with_tolerance(size * lower_bound)
    # Matching a set of equal or greater size requires more overlap, so the smaller side needs fewer signatures.
    smaller_signatures = _generate_signatures(
        smaller,
        _ceil_with_tolerance(2 * size * lower_bound / (1 + lower_bound)),
        size,
        "smaller",
    )
    larger_signatures = _generate_signatures(larger, min_overlap, min_overlap, "larger")
    parallelism = larger.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        ceil(
            smaller_signatures.union(larger_signatures).count() / _SIGNATURES_PER_TASK
        ),
        parallelism,
    )
    pair_bound = greatest("smaller.floor", "larger.floor")
    required_overlap = _ceil_with_tolerance(
        (col("smaller.size") + col("larger.size")) * pair_bound / (1 + pair_bound)
    )
    overlap = array_size(array_intersect("smaller.word_ids", "larger.word_ids"))
    can_match = (least("smaller.reach", "larger.reach") >= required_overlap) & coalesce(
        overlap >= required_overlap, lit(True)
    )
    similarity = overlap / (col("smaller.size") + col("larger.size") - overlap)
    return (
        skew_join(
            larger_signatures,
            smaller_signatures,
            ["signature"],
            partitions=n_partitions,
        )
        .where(is_ordered & can_match)
        .select(
            col("smaller.id").alias("smaller_id"),
            col("larger.id").alias("larger_id"),
            similarity.alias("known"),
        )
    )


def _generate_signatures(
    word_sets: DataFrame, min_overlap: Column, min_match_size: Column, set_alias: str
) -> DataFrame:
    """Hash every combination of words that could be the first words shared with a matching set.

    ``reach`` is the maximum possible overlap, given that these are the first shared words.
    """
    lengths = [
        when((min_match_size <= max_size) & (col("size") >= min_size), length)
        for length, min_size, max_size in _SIGNATURE_LENGTHS
    ]
    signatures = word_sets.select(
        "*",
        (array_size("word_ids") - min_overlap).alias("spare"),
        explode(array_distinct(array_compact(array(*lengths)))).alias("length"),
        lit(-1).alias("position"),
        lit(0).cast("bigint").alias("signature"),
    ).where("spare >= 0")
    for n_selected in range(max(length for length, _, _ in _SIGNATURE_LENGTHS)):
        is_incomplete = col("length") > n_selected
        next_positions = when(
            is_incomplete, sequence(col("position") + 1, col("spare") + n_selected)
        )
        next_hash = when(
            is_incomplete, xxhash64("signature", get("word_ids", "position"))
        )
        signatures = signatures.withColumn(
            "position", explode(next_positions.otherwise(array("position")))
        )
        signatures = signatures.withColumn(
            "signature", next_hash.otherwise(col("signature"))
        )
    max_overlap = col("length") + array_size("word_ids") - col("position") - 1
    inline_word_ids = when(array_size("word_ids") <= _MAX_INLINE_WORDS, col("word_ids"))
    set_metadata = struct(
        "id",
        "size",
        "floor",
        max_overlap.alias("reach"),
        inline_word_ids.alias("word_ids"),
    )
    return signatures.select("signature", set_metadata.alias(set_alias)).hint(
        _SORT_MERGE_HINT
    )


def _verified(
    candidates: DataFrame, left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.distinct()
    for side, word_sets in (("left", left), ("right", right)):
        pairs = pairs.join(
            word_sets.select(
                col("id").alias(f"{side}_id"), struct(*_WORD_SET_COLUMNS).alias(side)
            ),
            f"{side}_id",
        )
    similarity = _jaccard(col("left"), col("right"))
    return pairs.where(similarity >= threshold).select(
        "left_id", "right_id", similarity.alias("similarity")
    )


def find_single_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs (``left_code``, ``right_code``) with a Levenshtein distance of exactly 1.

    Both inputs need a ``code`` column. Matching codes share the prefix and suffix around the edit, which
    form the join key. The number of codes per key is bounded by the alphabet size plus one.
    """

    def generate_edit_keys(codes: DataFrame, code_alias: str) -> DataFrame:
        code = col("code")
        start = col("start")
        width = col("width")
        edit_key = xxhash64(start, overlay(code, lit(""), start + 1, width))
        return (
            codes.select("code")
            .distinct()
            .withColumn("width", explode(lit([0, 1])))
            .where(F.length(code) >= width)
            .withColumn("start", explode(sequence(lit(0), F.length(code) - width)))
            .select(code.alias(code_alias), edit_key.alias("around"))
            .hint(_SORT_MERGE_HINT)
        )

    pairs = generate_edit_keys(left, "left_code").join(
        generate_edit_keys(right, "right_code"), "around"
    )
    return (
        pairs.where(levenshtein("left_code", "right_code", 1) == 1)
        .select("left_code", "right_code")
        .distinct()
    )
