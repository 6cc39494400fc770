"""An n-gram language model for scoring documents by perplexity.

Uses interpolated modified Kneser-Ney smoothing from Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling" (1998). Tokenization splits on ASCII whitespace and lowercases ASCII letters.
Every text is padded with start symbols and one end token, so a null or empty text consists of just the end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, substring_index

from pricelens.llm.arrays import hash_rows, segment_sums
from pricelens.llm.excerpts import TableSlice, TextChunks
from pricelens.llm.hash_arrays import (
    HashArrays,
    create_hash_arrays,
    shard_rows,
    distribute_to_workers,
)
from pricelens.llm.ngram_counts import (
    START,
    count_ngrams,
    count_words,
    distinct_tokens,
    build_ngrams,
    lag_tokens,
    tokenize_texts,
)
from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import create_scratch_folder

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Handles to a trained model's arrays, plus summary statistics. Lists are sorted by order, unigrams first."""

    vocabulary: HashArrays
    tables: list[HashArrays]
    # Per order: the total count, followed by the number of n-grams with a count of 1, 2, 3, 4 and 5+.
    count_summaries: list[list[int]]

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.count_summaries[-1][0]

    @property
    def n_distinct_tokens(self) -> int:
        """The size of the vocabulary."""
        return sum(self.count_summaries[0][1:])

    def discounts(self, order: int) -> tuple[float, ...]:
        """Return the discounts for counts of 1, 2 and 3+ at the given n-gram order."""
        n = self.count_summaries[order - 1]
        if not all(n[1:5]):
            return FALLBACK_DISCOUNTS
        estimates = tuple(
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def probabilities(
        self, distinct_ids: np.ndarray, tokens: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability given its context. Out-of-vocabulary words share one unknown token."""
        ngram_columns = build_ngrams(distinct_ids[tokens], n_tokens, len(self.tables))
        total, n1, n2, *n3_plus = self.count_summaries[0]
        context_stats = np.array([[total], [n1], [n2], [sum(n3_plus)]])
        probability = 1 / (self.n_distinct_tokens + 1)
        for order, table in enumerate(self.tables, 1):
            if order == 1:
                ngram_stats = table.lookup(hash_rows([distinct_ids])).take(
                    tokens, axis=1
                )
            else:
                ngram_stats = table.lookup(hash_rows(ngram_columns[-order:]))
            discounts = np.array([0, *self.discounts(order)])
            backoff_mass = sum(
                discount * n_grams
                for discount, n_grams in zip(discounts[1:], context_stats[1:])
            )
            mass = (
                ngram_stats[0]
                - discounts.take(ngram_stats[0], mode="clip")
                + backoff_mass * probability
            )
            probability = np.where(
                context_stats[0] > 0,
                mass / np.maximum(context_stats[0], 1),
                probability,
            )
            start_stats = table.lookup(hash_rows([np.array([START])] * order))
            context_stats = lag_tokens(ngram_stats[1:], n_tokens, start_stats[1:])
        return probability


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_text_bytes: int = 4 << 20,
) -> LanguageModel:
    """Train a model by counting all n-grams in ``text``, without pruning n-grams or deduplicating rows.

    Args:
        folder: where to save the model for :func:`load_language_model`. Defaults to a shared scratch
            folder that lasts until the application ends.
        shard_text_bytes: bytes of input text per shard, which bounds memory usage per task.

    If there is no training text, every token has probability 1.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = folder or create_scratch_folder(spark)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(text_bytes / shard_text_bytes)

    vocabulary = create_hash_arrays(spark, folder, "vocabulary", n_shards, 2)
    count_words(texts, vocabulary)
    distribute_to_workers(spark, vocabulary)
    widths = [5] * (order - 1) + [1]
    tables = [
        create_hash_arrays(spark, folder, f"order-{n}", n_shards, width)
        for n, width in enumerate(widths, 1)
    ]
    count_ngrams(texts, vocabulary, tables)
    for table in tables:
        distribute_to_workers(spark, table)
    _build_manifest(spark, [vocabulary, *tables]).write.parquet(f"{folder}/manifest")
    return _read_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a trained model from ``folder`` and distribute its tables to the workers."""
    model = _read_model(spark, folder)
    for table in (model.vocabulary, *model.tables):
        distribute_to_workers(spark, table)
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of every row.

    If each worker can memory-map the whole model, scoring runs map-side without a shuffle. For larger models, each
    chunk of texts fetches only the entries it needs (see :mod:`.excerpts`). Both paths produce the same scores.

    Returns ``doc_id`` (nulls and duplicates preserved), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``unigram_score`` (baseline log10 probability under add-one smoothed unigrams), ``score`` (log10 probability
    under the model) and ``perplexity``. Other input columns are ignored.
    """

    def score_chunk(
        _: int,
        chunk: pa.RecordBatch,
        vocabulary: HashArrays | TableSlice,
        *tables: TableSlice,
    ) -> pa.RecordBatch:
        unique_tokens, tokens, n_tokens = tokenize_texts(chunk["text"])
        ids, counts = vocabulary.lookup(unique_tokens)
        unigram_log_probs = np.log10(
            (counts + 1) / (model.n_tokens + model.n_distinct_tokens + 1)
        )
        probabilities = replace(model, tables=tables).probabilities(
            ids, tokens, n_tokens
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "n_known": segment_sums((counts > 0)[tokens], n_tokens, np.int64),
                "unigram_score": segment_sums(
                    unigram_log_probs[tokens], n_tokens, np.float64
                ),
                "score": segment_sums(np.log10(probabilities), n_tokens, np.float64),
            }
        )

    texts = documents.select("doc_id", "text")
    chunks = TextChunks(texts)
    words = chunks.access(model.vocabulary, distinct_tokens)
    ngrams = [
        chunks.access(table, partial(_ngram_hashes, order), words)
        for order, table in enumerate(model.tables, 1)
    ]
    scores = chunks.map(
        score_chunk, f"doc_id {texts.dtypes[0][1]}, {_SCORES_SCHEMA}", words, *ngrams
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _ngram_hashes(
    order: int, chunk: pa.RecordBatch, vocabulary: HashArrays | TableSlice
) -> np.ndarray:
    """Return the lookup keys for scoring a chunk at ``order``: hashes of its n-grams and of the start context."""
    unique_tokens, tokens, n_tokens = tokenize_texts(chunk["text"])
    ngram_columns = build_ngrams(
        vocabulary.lookup(unique_tokens)[0][tokens], n_tokens, order
    )
    return hash_rows([np.append(column, START) for column in ngram_columns])


def _build_manifest(spark: SparkSession, tables: list[HashArrays]) -> DataFrame:
    """Build one manifest row per table, with its metadata and count summary. The vocabulary is order 0."""

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order, shard, content in zip(
                batch["order"].to_pylist(), batch["shard"].to_pylist(), batch["content"]
            ):
                table = tables[order]
                summary = np.zeros(6, np.int64)
                if order:
                    rows, frequencies = table.one_shard(
                        shard, content.as_py()
                    ).distinct_rows(shard)
                    np.add.at(
                        summary, np.minimum(rows[0], 5), frequencies * (rows[0] > 0)
                    )
                    summary[0] += rows[0] @ frequencies
                metadata = {
                    "order": order,
                    "uri": table.uri,
                    "n_shards": table.n_shards,
                    "n_values": table.n_values,
                }
                yield pa.RecordBatch.from_pylist(
                    [metadata | {"summary": summary.tolist()}]
                )

    shards = (
        shard_rows(spark, table).withColumn("order", lit(order))
        for order, table in enumerate(tables)
    )
    return (
        reduce(DataFrame.union, shards)
        .mapInArrow(
            summarise_shards,
            "order long, uri string, n_shards long, n_values long, summary array<long>",
        )
        .groupBy(
            "order",
            substring_index("uri", "/", -1).alias("name"),
            "n_shards",
            "n_values",
        )
        .agg(array(*(F.sum(col("summary")[i]) for i in range(6))).alias("summary"))
    )


def _read_model(spark: SparkSession, folder: str) -> LanguageModel:
    rows = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    vocabulary, *tables = (
        HashArrays(
            FileSystemPath(spark, f"{folder}/{row.name}").uri(),
            row.n_shards,
            row.n_values,
        )
        for row in rows
    )
    return LanguageModel(vocabulary, tables, [row.summary for row in rows[1:]])
