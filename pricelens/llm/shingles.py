"""Convert documents to word shingle sets and assign the initial regions for a Jaccard similarity join.

Almost all document pairs have distance 1, so random pivots cannot partition the data at the top level.
Initial pivots are chosen by prefix filtering instead: each shingle maps to one set containing it (its pivot), and
a set is assigned to the regions of its rarest shingles' pivots. Under a global shingle ordering, two sets with
similarity at least t share a shingle that is not among the last ceil(t n) - 1 of either (Bayardo, Ma and
Srikant, "Scaling Up All Pairs Similarity Search", 2007). Every similar pair therefore shares a region, and a set
with enough unique shingles is not assigned to any.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from pricelens.llm import arrays
from pricelens.llm.frames import with_salt
from pricelens.llm.regions import Sets

# Shingles that are common in a sample of the documents sort last and are never shuffled. The sample and the cap on
# common shingles only affect how work is distributed: any shingle ordering yields the same similar pairs.
_SAMPLE_ONE_IN = 128
_MIN_COMMON_SAMPLE_COUNT = 4
_MAX_COMMON_SHINGLES = 1_000_000
_SHINGLES_PER_BUCKET = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return each text's distinct shingle hashes. Texts under ``width`` words yield one, or none without words."""
    word_hashes, n_words = arrays.word_hashes(texts)
    n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width), 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words + width)[:-1], n_windows
    )
    windows = [padded[shift : len(padded) - width + shift] for shift in range(width)]
    shingles = arrays.hash_rows(windows)[starts].view(np.int64)
    offsets = arrays.lengths_to_offsets(n_windows).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    set_ids = Sets(shingles, n_windows).owners()
    distinct_indices = arrays.run_starts(set_ids, shingles)
    return Sets(
        shingles[distinct_indices],
        np.bincount(set_ids[distinct_indices], minlength=len(n_words)),
    )


def fingerprints(sets: Sets) -> np.ndarray:
    """Compute a 64-bit hash of each set."""
    return arrays.segment_sums(arrays.mix64(sets.elements), sets.sizes, np.uint64).view(
        np.int64
    )


def with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its sorted ``shingles`` and their ``fingerprint``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            shingle_lists = arrays.to_list_array(
                sets.elements, arrays.lengths_to_offsets(sets.sizes)
            )
            shingled = chunk.drop_columns("text").append_column(
                "shingles", shingle_lists
            )
            yield shingled.append_column("fingerprint", pa.array(fingerprints(sets)))

    other_fields = map(" ".join, rows.drop("text").dtypes)
    return rows.mapInArrow(
        shingle_batches,
        ", ".join([*other_fields, "shingles array<long>", "fingerprint long"]),
    )


def common_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast three arrays: the most frequent shingles in ascending hash order, their sample counts and pivots."""
    hashed_docs = with_salt(texts, "doc_id", "salt").select(
        xxhash64("doc_id", "salt").alias("lot"), "text"
    )
    counts = (
        with_shingles(hashed_docs.where(pmod("lot", lit(_SAMPLE_ONE_IN)) == 0), width)
        .select("lot", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("frequency"), F.min("lot").alias("pivot"))
        .where(col("frequency") >= _MIN_COMMON_SAMPLE_COUNT)
    )
    table = (
        counts.orderBy(desc("frequency"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return texts.sparkSession.sparkContext.broadcast(
        [np.asarray(column) for column in table.columns]
    )


def describe_sets(
    texts: DataFrame, width: int, threshold: Fraction, common_bc: Broadcast
) -> DataFrame:
    """Compute each row's ``class_key``, ``n_shingles``, ``n_common`` and the pivots of its common prefix shingles."""

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, frequencies, pivots = common_bc.value
        for chunk in arrays.iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            is_common, common_indices = _find_common(sets, common_bc)
            n_common = arrays.segment_sums(is_common, sets.sizes, np.int64)
            n_common_in_prefix = (
                n_common
                + 1
                + (-sets.sizes * threshold.numerator // threshold.denominator)
            )
            common_pivots = [[]] * len(sets)
            offsets = arrays.lengths_to_offsets(n_common)
            for row in np.flatnonzero(n_common_in_prefix > 0):
                indices = common_indices[offsets[row] : offsets[row + 1]]
                prefix_indices = indices[
                    np.lexsort([pivots[indices], frequencies[indices]])[
                        : n_common_in_prefix[row]
                    ]
                ]
                common_pivots[row] = np.unique(pivots[prefix_indices]).tolist()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "class_key": fingerprints(sets),
                    "n_shingles": sets.sizes,
                    "n_common": n_common,
                    "common_pivots": pa.array(common_pivots, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, class_key long, n_shingles long, n_common long, common_pivots array<long>"
    return texts.mapInArrow(describe_batches, schema)


def assign_initial_pivots(
    texts: DataFrame,
    classes: DataFrame,
    width: int,
    threshold: Fraction,
    common_bc: Broadcast,
) -> DataFrame:
    """Return the classes (distinct rows of :func:`describe_sets`) that may have a match, with sorted ``pivots``."""
    n_shingles = (
        classes.agg(
            F.sum((col("n_shingles") - col("n_common")) * col("copies"))
        ).first()[0]
        or 1
    )
    shared_counts = _shared_shingles(
        texts, width, common_bc, math.ceil(n_shingles / _SHINGLES_PER_BUCKET)
    )
    frequency_window = Window.partitionBy("class_key").orderBy(
        desc("frequency"), desc("pivot")
    )
    suffix_length = col("n_common") + col("n_as_common")
    rare_pivots = (
        shared_counts.repartition("class_key")
        .groupBy("class_key", "frequency", "pivot")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_as_common", F.sum("n").over(frequency_window))
        .join(classes.select("class_key", "n_shingles", "n_common"), "class_key")
        .where(
            suffix_length * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
        .groupBy("class_key")
        .agg(collect_set("pivot").alias("rare_pivots"))
    )
    pivots = sort_array(
        array_union("common_pivots", coalesce("rare_pivots", "common_pivots"))
    )
    return (
        classes.join(rare_pivots, "class_key", "left")
        .withColumn("pivots", pivots)
        .where("size(pivots) > 0")
    )


def _find_common(sets: Sets, common_bc: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the elements that are common shingles, and their indices in the broadcast table."""
    shingles = common_bc.value[0]
    low_bits_mask = (1 << 24) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[shingles & low_bits_mask] = True
    is_common = prefilter[sets.elements & low_bits_mask]
    candidates = sets.elements[is_common]
    indices = np.searchsorted(shingles, candidates)
    is_found = shingles.take(indices, mode="clip") == candidates
    is_common[is_common] = is_found
    return is_common, indices[is_found]


def _shared_shingles(
    texts: DataFrame, width: int, common_bc: Broadcast, n_buckets: int
) -> DataFrame:
    """Count each class's shared rare shingles (``n``) by ``frequency`` and ``pivot``.

    ``frequency`` is the number of classes containing a shingle, and ``pivot`` is their lowest class key.
    Shingles are bucketed and truncated to 32 bits for the shuffle. Hash collisions within a bucket inflate
    frequencies, but this changes the shingle ordering equally for all sets, so no similar pair is missed.
    """

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            is_rare = ~_find_common(sets, common_bc)[0]
            shingles = sets.elements[is_rare]
            set_ids = sets.owners()[is_rare]
            buckets = ((shingles >> 32) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            buckets, set_ids = buckets[order], set_ids[order]
            run_starts = arrays.run_starts(buckets, set_ids)
            bucket_starts = arrays.run_starts(buckets)
            bucket_offsets = np.append(bucket_starts, len(order))
            run_offsets = np.searchsorted(run_starts, bucket_offsets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_starts].astype(np.int64),
                    "class_keys": arrays.to_list_array(
                        fingerprints(sets)[set_ids[run_starts]], run_offsets
                    ),
                    "sizes": arrays.to_list_array(
                        np.diff(run_starts, append=len(order)).astype(np.int32),
                        run_offsets,
                    ),
                    "shingles": arrays.to_list_array(
                        shingles[order].astype(np.int32), bucket_offsets
                    ),
                }
            )

    def count_shared(bucket: pa.Table) -> pa.Table:
        class_keys, sizes, shingles = (
            arrays.flatten_list_array(column)[0] for column in bucket.columns[1:]
        )
        key_order = np.argsort(class_keys)
        entries = np.sort(
            shingles.astype(np.int64) << 32 | np.repeat(np.argsort(key_order), sizes)
        )
        is_repeated = entries[1:] >> 32 == entries[:-1] >> 32
        entries = entries[np.append(is_repeated, False) | np.append(False, is_repeated)]
        # Deduplicate identical sets so each class is counted once.
        class_keys = class_keys[key_order]
        entries = entries[
            np.append(True, class_keys[1:] != class_keys[:-1])[entries & 0xFFFFFFFF]
        ]
        set_ids = entries & 0xFFFFFFFF
        starts = arrays.run_starts(entries >> 32)
        frequency = np.diff(starts, append=len(entries))
        columns = np.stack(
            [
                set_ids,
                np.repeat(frequency, frequency),
                np.repeat(set_ids[starts], frequency),
            ]
        )
        columns = columns[:, columns[1] > 1]
        columns = columns[:, np.argsort(arrays.hash_rows(columns))]
        group_starts = arrays.run_starts(*columns)
        (set_ids, frequency, pivots), n = columns[:, group_starts], np.diff(
            group_starts, append=columns.shape[1]
        )
        return pa.table(
            {
                "class_key": class_keys[set_ids],
                "frequency": frequency,
                "pivot": class_keys[pivots],
                "n": n,
            }
        )

    bucketed = texts.select("text").mapInArrow(
        bucket_shingles,
        "bucket long, class_keys array<long>, sizes array<int>, shingles array<int>",
    )
    return bucketed.groupBy("bucket").applyInArrow(
        count_shared, "class_key long, frequency long, pivot long, n long"
    )
