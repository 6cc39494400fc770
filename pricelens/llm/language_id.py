"""Language identification that combines a page's text with signals from its markup, URL and host.

A language's posterior is the product of a prior and three likelihoods: the text under a naive Bayes model of
byte trigrams, the declared language, and the country-code top-level domain (TLD). The prior is the language
distribution of the other texts on the same host, smoothed hierarchically: host towards domain, domain towards
TLD, and TLD towards the whole dataset. The text likelihood dominates for long texts, while short texts rely more
on the other signals.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from pricelens.functions.urls import host
from pricelens.llm.arrays import (
    to_list_array,
    segment_sums,
    text_bytes,
    iter_text_chunks,
)
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

UNDETERMINED = "und"
# The model stores one value per language and trigram bucket, so this bounds the data collected and broadcast.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_SMOOTHING = 0.5
# The noise baseline is uniform over buckets. On average, a text is more likely under its own language than under noise.
_LOG_NOISE = -_BUCKET_BITS * math.log(2)

# Country-code TLDs, keyed by the majority language of their pages.
NATIONAL_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class TextModel:
    """Log probabilities per language and trigram bucket, with a mask of the buckets seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_known: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and rejection thresholds for language identification."""

    # Each byte appears in three trigrams, so the text log likelihood is weighted by one third.
    text_weight: float = 1 / 3
    # Likelihood ratios for a language that matches the declared language or the TLD.
    declared_odds: float = 20.0
    suffix_odds: float = 10.0
    # Pseudo-count, in texts, given to the parent level when smoothing a host, domain or TLD prior.
    prior_strength: float = 10.0
    min_confidence: float = 0.65
    # A text is undetermined if its fraction of known trigrams is below this threshold.
    min_known_share: float = 0.5
    # A text is also undetermined if the likelihood ratio of noise to the best language exceeds this. It is the only
    # check that catches gibberish from the labelled training data, whose trigrams are known to the model.
    noise_odds: float = 100.0


def train_text_model(labelled_df: DataFrame, label_column: str = "lang") -> TextModel:
    """Train a naive Bayes model on the trigram counts of every labelled ``text``. Rows are not deduplicated."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for chunk in iter_text_chunks(batches):
            for language in chunk["language"].unique().to_pylist():
                buckets, _ = _trigrams(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
                counts[language] = counts.get(language, 0) + np.bincount(
                    buckets, minlength=1 << _BUCKET_BITS
                )
        for language, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": n[seen],
                }
            )

    counts_df = materialize(
        labelled_df.select(col(label_column).alias("language"), "text")
        .dropna()
        .mapInArrow(count_trigrams, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.language
        for row in counts_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} languages")
    table = counts_df.toArrow()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    language_indices = pc.index_in(
        table["language"], pa.array(languages, table["language"].type)
    )
    counts[np.asarray(language_indices), np.asarray(table["bucket"])] = np.asarray(
        table["n"]
    )
    is_known = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + np.float32(_SMOOTHING * is_known.sum())
    return TextModel(
        languages, np.log((counts + _SMOOTHING) / totals) * is_known, is_known
    )


def extract_language_signals(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Extract the visible ``text``, ``declared`` language and ``host`` from web pages (``url``, ``html``)."""
    hidden_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
    markup = regexp_replace("html", hidden_pattern, " ")
    declared = regexp_extract(
        markup, r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""", 1
    )
    return pages.select(
        id_column,
        regexp_replace(markup, r"<[^<>]*>|&#?\w+;", " ").alias("text"),
        nullif(declared, lit("")).alias("declared"),
        regexp_replace(host("url"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
    )


def identify_languages(
    df: DataFrame,
    model: TextModel,
    id_columns: Sequence[str | Column] = ("doc_id",),
    *,
    host_column: str | None = None,
    declared_column: str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``id_columns``, predicted ``language``, posterior ``confidence`` and ``accepted`` flag.

    The most probable language is accepted if it meets the confidence threshold; ties are broken alphabetically.
    Texts that are null, have no letters, are mostly unknown to the model or look like noise get ``und`` with
    confidence 0, as do all texts if the model has no languages. A null or unknown declared language is ignored,
    and rows without a host are grouped as a single host. Duplicate rows each count towards the priors, and other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    optional_columns = (
        lower(name) if name else lit(None).cast("string")
        for name in (host_column, declared_column)
    )
    signals = df.select(struct(*id_columns), *optional_columns, "text").toDF(
        "ids", "host", "declared", "text"
    )
    if model.languages:
        posterior = _compute_posteriors(
            materialize(_with_likelihoods(signals.fillna("", "host"), model, fusion)),
            model,
            fusion,
        )
    else:
        posterior = signals.select("ids", lit(None).cast("array<double>").alias("odds"))
    best_index = array_position("odds", array_max("odds")).cast("int") - 1
    confidence = coalesce(array_max("odds") / _array_sum(col("odds")), lit(0.0))
    return posterior.select(
        "ids.*",
        coalesce(get(lit(model.languages), best_index), lit(UNDETERMINED)).alias(
            "language"
        ),
        confidence.alias("confidence"),
        (isnotnull("odds") & (confidence >= fusion.min_confidence)).alias("accepted"),
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each trigram centred on a letter byte, and the trigram count per text.

    All non-letter ASCII bytes are treated as the same separator.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.insert(
        data * ((data - np.uint8(ord("a")) < 26) | (data > 127)), offsets, 0
    )
    padded = np.append(letters, np.zeros(2, np.uint8))
    is_letter = letters[1:] != 0
    trigrams = np.ndarray(len(is_letter), "<u4", padded, strides=(1,)) << np.uint32(8)
    buckets = (trigrams[is_letter] >> np.uint32(8)) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.intp), segment_sums(
        is_letter, np.diff(offsets) + 1, np.int64
    )


def _with_likelihoods(
    signals: DataFrame, model: TextModel, fusion: FusionConfig
) -> DataFrame:
    """Return ``ids``, ``host`` and ``shares``: per-language likelihoods of a row's signals, normalized to sum to 1."""
    broadcast_model = signals.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, model.is_known)
    )
    n_languages = len(model.languages)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probabilities, is_known = broadcast_model.value
        for chunk in iter_text_chunks(batches):
            buckets, n = _trigrams(chunk["text"])
            scores = np.stack(
                [
                    segment_sums(row.take(buckets), n, np.float64)
                    for row in log_probabilities
                ],
                axis=1,
            )
            n_known = segment_sums(is_known.take(buckets), n, np.int64)
            is_noise = (
                n_known * _LOG_NOISE - scores.max(axis=1)
            ) * fusion.text_weight > math.log(fusion.noise_odds)
            is_readable = (
                (n_known > 0) & (n_known >= fusion.min_known_share * n) & ~is_noise
            )
            score_lists = to_list_array(
                scores.ravel(), np.arange(len(n) + 1) * n_languages
            )
            scored = chunk.drop_columns("text").append_column("scores", score_lists)
            yield scored.append_column("is_readable", pa.array(is_readable))

    def log_likelihood(language_index: int, language: str) -> Column:
        matches_declared = regexp_extract("declared", "^[a-z]+", 0) == language.lower()
        matches_tld = _suffix("host").isin(*NATIONAL_SUFFIXES.get(language, ()))
        return (
            col("scores")[language_index] * fusion.text_weight
            + when(matches_declared, math.log(fusion.declared_odds)).otherwise(0.0)
            + when(matches_tld, math.log(fusion.suffix_odds)).otherwise(0.0)
        )

    return (
        signals.mapInArrow(
            score_batches,
            f"{signals.drop('text').schema.toDDL()}, scores array<double>, is_readable boolean",
        )
        .withColumn(
            "logs",
            array(*(log_likelihood(*pair) for pair in enumerate(model.languages))),
        )
        .withColumn(
            "odds", transform("logs", lambda value: exp(value - array_max("logs")))
        )
        .select(
            "ids",
            "host",
            when(col("is_readable"), _normalize_probabilities(col("odds"))).alias(
                "shares"
            ),
        )
    )


def _compute_posteriors(
    likelihoods: DataFrame, model: TextModel, fusion: FusionConfig
) -> DataFrame:
    """Return ``ids`` and ``odds``, the unnormalized posterior. Each level's prior excludes the child's own counts."""
    n_languages = len(model.languages)

    def sum_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
        sums = (coalesce(F.sum(col("counts")[i]), lit(0.0)) for i in range(n_languages))
        return df.groupBy(*keys).agg(array(*sums).alias("counts"))

    def leave_one_out(pooled: Column) -> Column:
        return _normalize_probabilities(
            zip_with(pooled, "counts", lambda total, n: greatest(total - n, lit(1e-9)))
        )

    def smooth_counts(parent_counts: Column) -> Column:
        smoothed = zip_with(
            "counts",
            leave_one_out(parent_counts),
            lambda n, prior: n + fusion.prior_strength * prior,
        )
        return smoothed.alias("pooled")

    likelihoods = likelihoods.withColumnRenamed("shares", "counts")
    hosts = materialize(
        sum_counts(likelihoods, "host").withColumn("domain", _domain("host"))
    )
    domains = sum_counts(hosts, "domain").withColumn("suffix", _suffix("domain"))
    global_counts = lit([count + 1 for count in sum_counts(hosts).first().counts])
    level_counts = sum_counts(domains, "suffix").select(
        "suffix", smooth_counts(global_counts)
    )
    level_counts = skew_join(domains, level_counts, ["suffix"]).select(
        "domain", smooth_counts(col("pooled"))
    )
    level_counts = skew_join(hosts, level_counts, ["domain"]).select(
        "host", smooth_counts(col("pooled"))
    )
    odds = zip_with(
        "counts",
        leave_one_out(col("pooled")),
        lambda likelihood, prior: likelihood * prior,
    )
    return skew_join(likelihoods, level_counts, ["host"]).select(
        "ids", odds.alias("odds")
    )


def _suffix(column: str) -> Column:
    return regexp_extract(column, r"\.([a-z][^.]*)$", 1)


def _domain(column: str) -> Column:
    """Extract a host's last two labels, or three under a country-code second-level domain such as ``co.uk``."""
    has_cc_sld = col(column).rlike(r"\.(?:ac|com?|edu|gov|net|org)\.[a-z]{2}$")
    return when(has_cc_sld, substring_index(column, ".", -3)).otherwise(
        substring_index(column, ".", -2)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_probabilities(values: Column) -> Column:
    return aggregate(
        values,
        lit(0.0),
        lambda total, value: total + value,
        lambda total: transform(values, lambda v: v / total),
    )
