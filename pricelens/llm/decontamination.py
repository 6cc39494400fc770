"""Detect benchmark passages in training documents, allowing for word substitutions.

The search uses spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002): hashes of word windows in which
a fixed mask ignores some positions.
"""

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_repeat,
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from pricelens.llm.frames import (
    ROW_BYTES,
    document_key,
    lookup_join,
    broadcast_if_small,
    exclude_documents,
)
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

# Maximum size of the benchmark seed bitmap in 64-bit words, regardless of benchmark size.
_BITMAP_WORDS = 1 << 22
# Comparing a hit with one context costs about as much as hashing this many selections of a window.
_SELECTIONS_PER_COMPARISON = 8
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han blocks.
_UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)
_LETTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions beyond either end of a text count as mismatches. In a mask, ``#`` is a hashed position and ``-``
    an ignored one. For any two substitutions in 13 words, at least one default mask avoids both, so the defaults
    have no false negatives.

    An item shorter than the window must occur in full and may have the same proportion of mismatches: by default,
    one for items of 7 to 12 words. The masks for these lengths also have no false negatives. Items with fewer than
    ``shortest_item`` words, such as "Yes", are too short to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")
    shortest_item: int = 3

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - set("#-") or not mask.startswith("#") for mask in self.masks
        ):
            raise ValueError("a mask begins with # and consists of # and -")
        if (
            max(map(len, self.masks)) > self.window
            or not 0 <= self.substitutions < self.window
        ):
            raise ValueError("masks and substitutions must fit into the window")
        if not 1 <= self.shortest_item <= self.window:
            raise ValueError("the shortest item has a word, and fits into the window")

    @cached_property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return max(
            n - len(mask)
            for n in range(self.shortest_item, self.window + 1)
            for mask in self.masks_for(n)
        )

    @property
    def n_selections(self) -> int:
        """Number of ways to place the substitutions after a window's first word."""
        return math.comb(self.window - 1, self.substitutions)

    def needed(self, n_words: int) -> int:
        """Return the number of matching words required to overlap an item of this length."""
        n_words = min(n_words, self.window)
        return n_words - n_words * self.substitutions // self.window

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks for an item of this length, such that at least one avoids any allowed set of substitutions."""
        if n_words >= self.window:
            return self.masks
        n_replaced = n_words - self.needed(n_words)
        masks = tuple(mask for mask in self.masks if len(mask) <= n_words)
        placements = [
            (mask, start) for mask in masks for start in range(n_words - len(mask) + 1)
        ]
        positions = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask, start in placements
        ]
        if all(
            any(map(set(replaced).isdisjoint, positions))
            for replaced in combinations(range(n_words), n_replaced)
        ):
            return masks
        if n_replaced == 1 and (third := n_words // 3):
            return (
                "#" * (n_words - third),
                "#" * third + "-" * (n_words - 2 * third) + "#" * third,
            )
        return ("#" * (n_words // (n_replaced + 1)),)

    def selections(self) -> list[tuple[int, ...]]:
        """Return every combination of matching positions that forms an overlap, as offsets from the first match."""
        lengths = range(self.shortest_item, self.window + 1)
        return sorted(
            {
                (0, *rest)
                for n in lengths
                for rest in combinations(range(1, n), self.needed(n) - 1)
            }
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag whether each document (``doc_id``, ``text``) overlaps a benchmark item (``item_id``, ``text``).

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. Items that
    are too short are skipped, counted in a warning, and listed by :func:`find_skipped_items`. Null and empty texts
    never match, and long texts are not truncated. Null ids and duplicate rows are handled like any other row, and
    extra columns are ignored. An empty benchmark leaves every row clean, and an empty corpus returns no rows.

    Returns ``doc_id``, ``contaminated``, ``n_leaked_words`` (the number of document words that match an item within
    verified windows) and ``first_item`` (the lowest matching item id, or null if no matching item has an id).
    """
    contaminated = broadcast_if_small(
        _find_contaminated_documents(documents, benchmark, overlap)
    )
    return (
        documents.select("doc_id", document_key().alias("key"))
        .join(contaminated, "key", "left")
        .select(
            "doc_id",
            isnotnull("n_leaked_words").alias("contaminated"),
            "n_leaked_words",
            "first_item",
        )
        .fillna(0, ["n_leaked_words"])
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        documents,
        _find_contaminated_documents(documents, benchmark, overlap).select("key"),
    )


def find_skipped_items(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the benchmark rows that are skipped because their text is null or too short."""
    return benchmark.where(_word_count() < overlap.shortest_item)


def _tokenize_words() -> Column:
    patterns = f"[{_LETTERS}]+", f"[{_LETTERS}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTERS}]"
    ascii_words, unicode_words = (
        regexp_extract_all(lower("text"), lit(pattern), 0) for pattern in patterns
    )
    # The simpler pattern is cheaper and gives the same result on ASCII text.
    return when(octet_length("text") > length("text"), unicode_words).otherwise(
        ascii_words
    )


def _word_count() -> Column:
    return coalesce(array_size(_tokenize_words()), lit(0))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _get_required_masks(
    benchmark: DataFrame, overlap: OverlapConfig
) -> dict[str, list[int]]:
    """Map each required mask to the item lengths that use it. Lengths are capped at the window size."""
    length_counts = dict(
        benchmark.groupBy(least(_word_count(), lit(overlap.window))).count().collect()
    )
    if n_skipped := sum(
        length_counts.pop(n_words, 0) for n_words in range(overlap.shortest_item)
    ):
        logging.getLogger(__name__).warning(
            "%d benchmark items are too short to be searched for", n_skipped
        )
    masks = {}
    for n_words in sorted(length_counts) or [overlap.window]:
        for mask in overlap.masks_for(n_words):
            masks.setdefault(mask, []).append(n_words)
    return masks


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``key``, ``n_leaked_words`` and ``first_item`` for each contaminated document.

    Each hit is compared with every distinct benchmark context of its seed. A seed at the edge of a shared preamble
    has one context per item, so hits on such hot seeds are verified by hashing instead.
    """
    min_matches_by_length = lit(
        [overlap.needed(n_words) for n_words in range(overlap.window + 1)]
    )
    min_matches = min_matches_by_length[least("n_words", lit(overlap.window))]
    masks = _get_required_masks(benchmark, overlap)
    items = materialize(
        _generate_seeds(
            benchmark.select(col("item_id").alias("key"), "text"), overlap, masks
        )
        .groupBy(
            "seed",
            min_matches.alias("needed"),
            _seed_context(overlap).alias("item_context"),
        )
        .agg(F.min("key").alias("item_id"))
    )
    seeds = _generate_seeds(
        documents.select(document_key().alias("key"), "text"),
        overlap,
        dict.fromkeys(masks),
    )
    hits = _prefilter_by_bitmap(seeds, items).select(
        "key", "position", "seed", _seed_context(overlap).alias("context")
    )

    is_hot = col("count") * _SELECTIONS_PER_COMPARISON > overlap.n_selections
    hot_seeds = items.groupBy("seed").count().where(is_hot).select("seed")
    if hot_seeds.isEmpty():
        verified = _compared(hits, items, overlap)
    else:
        hits = materialize(hits)
        hot_seeds = broadcast_if_small(hot_seeds)
        compared = _compared(hits, items.join(hot_seeds, "seed", "left_anti"), overlap)
        hashed = _match_by_hash(
            hits.join(hot_seeds, "seed", "left_semi"),
            items.join(hot_seeds, "seed", "left_semi"),
            overlap,
        )
        verified = compared.unionByName(hashed)
    # Use explode_outer: with explode, Spark would infer a filter that verifies every hit a second time.
    return (
        verified.select(
            "key", "item_id", "start", explode_outer("equal").alias("offset")
        )
        .where(isnotnull("offset"))
        .groupBy("key")
        .agg(
            size(collect_set(col("start") + col("offset")))
            .cast("long")
            .alias("n_leaked_words"),
            F.min("item_id").alias("first_item"),
        )
    )


def _prefilter_by_bitmap(rows: DataFrame, target_seeds: DataFrame) -> DataFrame:
    """Filter rows by ``seed`` map-side with a broadcast bitmap of ``target_seeds``, allowing a few false positives."""
    word_index = (
        shiftrightunsigned("seed", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    )
    bit = expr("shiftleft(1L, cast(seed & 63 as int))")
    bitmap = target_seeds.groupBy(word_index).agg(bit_or(bit).alias("bits"))
    return (
        rows.select("*", word_index)
        .join(broadcast(bitmap), "word")
        .where(col("bits").bitwiseAND(bit) != 0)
    )


def _generate_seeds(
    texts: DataFrame, overlap: OverlapConfig, masks: Mapping[str, list[int] | None]
) -> DataFrame:
    """Generate one row per word position and mask. A mask applies to its listed text lengths, or to all if ``None``.

    ``words`` holds the text's word hashes, padded with nulls on both sides.
    """
    words = _tokenize_words()
    min_mask_length = min(map(len, masks))
    prefix, suffix = (
        array_repeat(lit(None).cast("long"), n) for n in (overlap.reach, overlap.window)
    )
    n_words = col("n_words")
    position = col("position")

    def build_seed(mask_index: int, mask: str) -> Column:
        selected_words = [
            col("words")[position + (overlap.reach + offset)]
            for offset in _mask_offsets(mask)
        ]
        mask_applies = (
            least(n_words, lit(overlap.window)).isin(masks[mask])
            if masks[mask]
            else lit(True)
        )
        return when(
            mask_applies & (position + len(mask) <= n_words),
            xxhash64(lit(mask_index), *selected_words),
        )

    positions = when(
        n_words >= min_mask_length, sequence(lit(0), n_words - min_mask_length)
    )
    seeds = [build_seed(mask_index, mask) for mask_index, mask in enumerate(masks)]
    return (
        texts.select(
            "key",
            concat(prefix, transform(words, lambda word: xxhash64(word)), suffix).alias(
                "words"
            ),
        )
        .withColumn("n_words", array_size("words") - overlap.reach - overlap.window)
        .withColumn("position", explode(positions))
        .withColumn("seed", explode(array(*seeds)))
        .where(isnotnull("seed"))
    )


def _seed_context(overlap: OverlapConfig) -> Column:
    """Return the slice of word hashes covering every window that contains the seed."""
    return F.slice("words", col("position") + 1, overlap.reach + overlap.window)


def _compared(hits: DataFrame, items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Compare each hit with every benchmark context of its seed.

    ``equal`` holds the offsets, relative to ``start``, of matching words within verified windows.
    """
    match_offsets = transform(
        "context", lambda word, i: when(word == col("item_context")[i], i)
    )
    min_matches = col("needed")

    def match_window(start: Column, i: Column) -> Column:
        return when(
            get("equal", i + min_matches - 1) - start < overlap.window,
            F.slice("equal", i + 1, min_matches),
        )

    verified = array_distinct(flatten(array_compact(transform("equal", match_window))))
    return (
        lookup_join(hits, items, ["seed"], ROW_BYTES + 8 * size("item_context"))
        .withColumn("equal", array_compact(match_offsets))
        .select(
            "key",
            "item_id",
            (col("position") - overlap.reach).alias("start"),
            verified.alias("equal"),
        )
    )


def _match_by_hash(
    hits: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Like :func:`_compared`, but join on hashed word selections to avoid pairwise comparison.

    Two windows overlap if they match on any selection. Each distinct window is verified once, regardless of how many
    documents or items contain it.
    """
    item_windows = _explode_windows(items, "item_context", overlap).groupBy(
        "window", "needed"
    )
    selections = broadcast_if_small(
        _explode_selections(
            item_windows.agg(F.min("item_id").alias("item_id")), overlap
        )
        .where(size("selection") == col("needed"))
        .groupBy("seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    windows = _explode_windows(hits, "context", overlap)
    window_hash = xxhash64("window").alias("window_hash")
    window_matches = (
        _prefilter_by_bitmap(
            _explode_selections(windows.select("window").distinct(), overlap),
            selections,
        )
        .join(selections, "seed")
        .groupBy(window_hash)
        .agg(
            array_distinct(flatten(collect_set("selection"))).alias("equal"),
            F.min("item_id").alias("item_id"),
        )
    )
    start = col("position") - overlap.reach + col("step")
    occurrences = materialize(
        windows.select("key", start.alias("start"), window_hash).distinct()
    )
    return skew_join(occurrences, window_matches, ["window_hash"]).drop("window_hash")


def _explode_windows(
    rows: DataFrame, context_col: str, overlap: OverlapConfig
) -> DataFrame:
    """Explode each context into one row per ``window`` that starts on a word, with its offset as ``step``."""
    return (
        rows.withColumn("step", explode(lit(list(range(overlap.reach + 1)))))
        .where(isnotnull(get(context_col, "step")))
        .withColumn("window", F.slice(context_col, col("step") + 1, overlap.window))
    )


def _explode_selections(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode each window into one row per ``selection`` that ends within the text, hashing its words as ``seed``."""
    selections = from_json(lit(json.dumps(overlap.selections())), "array<array<int>>")
    selected_words = (
        get("window", get("selection", index)) for index in range(overlap.window)
    )
    return (
        windows.withColumn("selection", explode(selections))
        .where(isnotnull(get("window", array_max("selection"))))
        .withColumn("seed", xxhash64("selection", *selected_words))
    )
