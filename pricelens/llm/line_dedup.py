"""Corpus-wide deduplication of repeated line sequences, such as boilerplate and quoted passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricelens.llm.frames import ROW_BYTES, document_key, broadcast_if_small
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate sequences of ``window_size`` lines, both within and across documents.

    Windows overlap, so longer duplicate passages are removed in full. The occurrence with the lowest
    (``doc_id``, line) counts as the original; null ids sort last. Lines must match exactly. Blank lines
    are skipped when building windows, and are removed only if they fall inside a removed window.

    Returns all input rows and columns with ``text`` cleaned, plus ``n_lines`` and ``n_removed_lines``,
    which overwrite existing columns of the same name. Null and empty texts have no lines and are unchanged;
    a text with all lines removed becomes empty. Rows with the same id and text are treated as one document
    and get the same result. Texts are never truncated, and empty input returns no rows.

    Only hashes are shuffled to find duplicates. The first occurrence of each window is found by partial
    aggregation, and hot keys are salted when the result is joined back.
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    duplicates = broadcast_if_small(
        _find_duplicate_lines(materialize(_hash_line_windows(documents, window_size))),
        ROW_BYTES + 4 * size("covered"),
    )
    joined = documents.select(
        document_key().alias("key"), struct("*").alias("row")
    ).join(duplicates, "key", "left")
    joined = joined.withColumn("lines", _split_lines(col("row.text")))

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "covered")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    new_columns = {
        "text": when(isnull("covered"), col("row.text")).otherwise(cleaned_text),
        "n_lines": when(col("row.text") != "", size("lines")).otherwise(0).cast("long"),
        "n_removed_lines": coalesce(array_size("covered"), lit(0)).cast("long"),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in new_columns
    ]
    return joined.withColumns(new_columns).select(*passthrough_columns, *new_columns)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each sliding window's first and last line index, and a 96-bit content hash split over two columns."""
    lines = col("lines")
    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(line.rlike(r"\S"), i))
    )
    window_starts = when(
        size("filled") >= window_size, sequence(lit(0), size("filled") - window_size)
    )
    line_indices = [
        col("filled")[col("start") + offset] for offset in range(window_size)
    ]
    window_lines = [lines[i] for i in line_indices]
    return (
        documents.select(
            document_key().alias("key"), _split_lines(col("text")).alias("lines")
        )
        .withColumn("filled", non_blank_indices)
        .withColumn("start", explode(window_starts))
        .select(
            "key",
            line_indices[0].alias("first_line"),
            line_indices[-1].alias("last_line"),
            xxhash64(*window_lines).alias("hash"),
            F.hash(*window_lines).alias("second_hash"),
        )
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return each document's distinct line indices covered by duplicate windows, excluding first occurrences."""
    hash_keys = ["hash", "second_hash"]
    position = struct("key", "first_line")
    repeated = (
        windows.groupBy(hash_keys)
        .agg(F.min(position).alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = skew_join(windows, repeated.drop("n"), hash_keys).where(
        position != col("earliest")
    )
    line_ranges = collect_set(sequence("first_line", "last_line"))
    return duplicates.groupBy("key").agg(
        array_distinct(flatten(line_ranges)).alias("covered")
    )
