"""Probabilistic column summaries: Bloom filters for membership and sketches for frequent items."""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

# With 8 bits set in one 64-bit word per value and 2.5 values per word, the filter uses 3.2 bytes
# per value and has a false positive rate of about 0.1%.
_BITS_PER_VALUE = 8
_VALUES_PER_WORD = 2.5
_WORDS_PER_SHARD = 4096
_MIN_SHARDS = 8

_MERGE_GROUPS = 256


def _word_index(column: str, n_shards: int) -> Column:
    return pmod(xxhash64(column), lit(n_shards * _WORDS_PER_SHARD))


def _bit_mask(column: str) -> Column:
    """Return the value's bit mask within its 64-bit word. A shift uses only the low six bits of its offset."""
    hash_value = xxhash64(lit("bits"), column)
    offsets = (
        shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a blocked Bloom filter of a column's non-null values, as a table (``shard``, ``n_shards``, ``words``).

    The filter is split into 32 KB shards, so it never has to fit in memory, regardless of the number of values.
    """
    values = df.select(column).dropna()
    n_shards = max(
        _MIN_SHARDS, ceil(values.count() / _VALUES_PER_WORD / _WORDS_PER_SHARD)
    )
    words = values.groupBy(_word_index(column, n_shards).alias("word_no")).agg(
        bit_or(_bit_mask(column)).alias("word")
    )
    word_indices = df.sparkSession.range(n_shards * _WORDS_PER_SHARD).toDF("word_no")
    sorted_words = sort_array(
        collect_list(struct("word_no", coalesce("word", lit(0)).alias("word")))
    )
    return (
        word_indices.join(words, "word_no", "left")
        .groupBy(floor(col("word_no") / _WORDS_PER_SHARD).alias("shard"))
        .agg(lit(n_shards).alias("n_shards"), sorted_words["word"].alias("words"))
    )


def filter_definitely_new(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose value is definitely not in the Bloom filter. False positives drop a few new values."""
    n_shards = bloom_filter.select("n_shards").first()[0]
    words = bloom_filter.select("shard", posexplode("words")).select(
        (col("shard") * _WORDS_PER_SHARD + col("pos")).alias("_word_no"),
        col("col").alias("_word"),
    )
    probes = df.withColumns(
        {"_word_no": _word_index(column, n_shards), "_bits": _bit_mask(column)}
    )
    return (
        probes.join(words, "_word_no")
        .where("_word & _bits != _bits")
        .select(df.columns)
    )


def find_frequent_values(df: DataFrame, column: str, one_in_n: int) -> DataFrame:
    """Return the values found in at least ``1 / one_in_n`` of the rows, and possibly some over half as frequent.

    ``n_rows`` overestimates a value's count by less than ``n_total / one_in_n / 2``. Each task builds a
    fixed-size frequent-items sketch. The sketches are merged in two stages, so no single task merges them all.
    """
    sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col(column), lit(10 * one_in_n)).alias(
            "sketch"
        ),
        count("*").alias("n_total"),
    )
    # Group by a constant so that a task without sketches emits nothing instead of an invalid empty merge.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(10 * one_in_n)).alias(
            "sketch"
        ),
        F.sum("n_total").alias("n_total"),
    )
    estimates = merged.select(
        inline(
            call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in_n))
        ),
        "n_total",
    )
    return estimates.toDF(column, "n_rows", "n_total").where(
        col("n_rows") * one_in_n >= col("n_total")
    )
