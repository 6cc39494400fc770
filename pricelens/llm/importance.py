"""Sample a corpus to match a target distribution, using importance weights over hashed n-grams.

The weights follow Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). To avoid
looping over texts, each task concatenates a batch into one string, tokenizes it in a single regex pass, and uses
document offsets to discard n-grams that cross document boundaries.
"""

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from pricelens.llm.arrays import text_bytes, iter_text_chunks
from pricelens.llm.frames import document_key, broadcast_if_small, with_positions
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

# Logarithms are stored as fixed-point integers (thousandths), so sums do not depend on summation order.
UNITS_PER_NAT = 1000
# Capped because every task receives one log ratio per bucket.
MAX_BUCKETS = 1 << 22

# Words consist of ASCII letters, digits and any non-ASCII characters. The NUL sentinel matches as an empty token;
# NULs within a text are replaced with spaces first.
_WORD_OR_SENTINEL = re.compile(rb"([0-9a-z\x80-\xff]+)|\x00")
_CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\0", string.ascii_lowercase.encode() + b" "
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of ``shortest`` to ``longest`` words by their CRC-32."""

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"features have one word or more, and fall into 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's bucket, each feature's document index, and each document's word count."""
        data, offsets = text_bytes(texts)
        joined = np.insert(
            np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
            offsets[1:],
            0,
        ).tobytes()
        tokens = _WORD_OR_SENTINEL.findall(joined)
        checksums = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
        sentinels = np.array(
            [i for i in np.flatnonzero(checksums == 0).tolist() if not tokens[i]],
            np.int64,
        )
        checksums, word_ends = np.delete(checksums, sentinels), sentinels - np.arange(
            len(sentinels)
        )
        word_docs = np.searchsorted(word_ends, np.arange(len(checksums)), side="right")

        continuations = (
            [b" " + token for token in tokens if token] if self.longest > 1 else []
        )
        features, feature_docs = [], []
        for n_words in range(1, self.longest + 1):
            if n_words > 1:
                checksums = np.fromiter(
                    map(zlib.crc32, continuations[n_words - 1 :], checksums.tolist()),
                    np.uint32,
                )
            if n_words >= self.shortest:
                last_word_docs = word_docs[n_words - 1 :]
                is_same_doc = word_docs[: len(checksums)] == last_word_docs
                features.append(checksums[is_same_doc])
                feature_docs.append(last_word_docs[is_same_doc])
        return (
            np.concatenate(features) % self.n_buckets,
            np.concatenate(feature_docs),
            np.diff(word_ends, prepend=0),
        )


def bucket_counts(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket across the ``text`` column. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(
                features.of(chunk["text"])[0], minlength=features.n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial = texts.select("text").mapInArrow(count_partition, "bucket long, n long")
    totals = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, int)
    counts[np.asarray(totals["bucket"])] = totals["n"]
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample ``percent`` percent of the (``doc_id``, ``text``) rows with at least ``min_words`` words, rounded down.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_features``, ``weight`` (the sum of its features'
    log ratios for the target's ``text``), ``score`` (the weight plus Gumbel noise derived from the seed and id),
    ``rank`` (1-based by descending score; null if not sampled) and ``key`` (the join key for
    :func:`filter_sampled_documents`). Taking the top scores is equivalent to sampling without replacement in
    proportion to the importance weights.

    Ties are broken by ascending id, nulls last. A null id gets the same noise as an empty one. Null and empty texts
    have no features and a weight of 0, and texts are never truncated. Duplicate rows are counted and ranked
    individually. An empty target is uniform over the buckets, an empty corpus returns no rows, and extra columns
    are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw lies between 0 and 100 percent")
    log_ratios = bucket_log_ratios(
        bucket_counts(documents, features), bucket_counts(target, features)
    )
    weighted = _compute_importance_weights(documents, features, log_ratios).withColumn(
        "doc_id", col("key.doc_id")
    )
    scored = materialize(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
    )

    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.where(is_eligible).count() // 100
    ranked = with_positions(
        scored.where(is_eligible).withColumn("order", struct(-col("score"), "key")),
        "order",
    )
    rank = when(col("position") <= sample_size, col("position")).alias("rank")
    all_rows = ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)
    return all_rows.select(
        "doc_id", "n_words", "n_features", "weight", "score", rank, "key"
    )


def filter_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows selected by :func:`importance_sample` and their duplicates, preserving all columns."""
    keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
    sampled_keys = broadcast_if_small(
        sample.where(isnotnull("rank")).select("key").distinct()
    )
    return skew_join(keyed, sampled_keys, ["key"], "left_semi").select("row.*")


def _compute_importance_weights(
    documents: DataFrame, features: HashedNgrams, log_ratios: np.ndarray
) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            buckets, feature_docs, n_words = features.of(chunk["text"])
            n_features = np.bincount(feature_docs, minlength=len(chunk))
            weights = np.bincount(feature_docs, log_ratios[buckets], len(chunk)).astype(
                np.int64
            )
            stats = {"n_words": n_words, "n_features": n_features, "weight": weights}
            yield pa.record_batch({"key": chunk["key"]} | stats)

    keyed = documents.select(document_key().alias("key"), "text")
    return keyed.mapInArrow(
        compute,
        f"key {dict(keyed.dtypes)['key']}, n_words long, n_features long, weight long",
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-UNITS_PER_NAT * log(-log(uniform)))
