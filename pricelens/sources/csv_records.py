"""Splittable CSV reader for files of any size, with support for multiline quoted fields.

A task that starts mid-file cannot tell whether a line feed ends a record. Each line is therefore first reduced to a
state transition that maps its start state (outside or inside quotes) to its end state. A prefix scan composes these
transitions within each block (byte range) of the file, for both possible start states. The same scan across the
blocks of each file then resolves each block's actual start state and the number of preceding records.

Counting quotes is not enough, because a quote in an unquoted field, as in ``3" knob``, does not open a quoted field.
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    is_valid_utf8,
    isnotnull,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
)

from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import materialize

# Error codes for malformed records.
INVALID_UTF8 = "invalid_utf8"
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"
# A quote that is not closed within this many bytes is treated as unclosed, since a record must fit in a single task.
MAX_RECORD_BYTES = 256 << 20

_OUTSIDE, _INSIDE = _STATES = (0, 1)
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_COMPLETE_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
)
_BLOCK = ["file", "block"]
_RECORD = ["file", "record_no"]


def read_file_lines(
    spark: SparkSession, path: str, file: Column | None = None
) -> DataFrame:
    """Read each ``line`` with its ``block`` offset and its ``file`` identifier, which defaults to the file path.

    ``file`` is an expression over Spark's ``_metadata``, so filters on it prune files using only the file listing.
    The path is treated as a glob only if it does not exist literally, so names like ``prices[1].csv`` work.
    """
    fs_path = FileSystemPath(spark, path)
    return spark.read.text(
        fs_path.exact_glob() if fs_path.exists() else path, lineSep="\n"
    ).select(
        (col("_metadata.file_path") if file is None else file).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def parse_csv_records(lines: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Parse the output of :func:`read_file_lines` into records. Accepts LF or CRLF endings and skips empty lines.

    Returns ``file``, ``record_no`` (1-based per file), the raw ``record``, its ``fields``, its ``problem`` if any,
    and the text and fields of the file's first record as ``header_record`` and ``header``.
    Empty fields are null.

    A record with invalid UTF-8 is decoded as Latin-1, which is lossless. A record with an unclosed quote has null
    ``fields`` and is returned as one row per line.
    """
    records, blocks = _parse_records_and_blocks(lines, encoding, keep_empty_text=False)
    header_records = records.where("record_no = 1 and fields is not null").select(
        "file", "record", "fields"
    )
    # Join headers per block so that a file's records are not all shuffled to one partition.
    block_headers = materialize(
        blocks.select(*_BLOCK).join(
            header_records.toDF("file", "header_record", "header"), "file"
        )
    )
    return records.join(block_headers, _BLOCK, "left").drop("block")


def parse_records_without_headers(
    lines: DataFrame, encoding: str = "utf-8"
) -> DataFrame:
    """Parse records like :func:`parse_csv_records`, returning a materialized table without the header columns.

    Quoted empty fields are kept as empty strings instead of null.
    """
    return _parse_records_and_blocks(lines, encoding, keep_empty_text=True)[0].drop(
        "block"
    )


def _parse_records_and_blocks(
    lines: DataFrame, encoding: str, keep_empty_text: bool
) -> tuple[DataFrame, DataFrame]:
    is_utf8 = _is_utf8(encoding)
    scanned_lines = materialize(_scan_blocks(lines))
    # Materialize small tables before joining, so Spark knows their size and avoids shuffling the lines.
    blocks = materialize(_compute_block_start_states(scanned_lines.where("is_last")))
    raw_record = col("record")
    is_valid = is_valid_utf8(raw_record) & lit(is_utf8)
    decoded_record = when(is_valid, raw_record).otherwise(
        decode(raw_record.cast("binary"), "ISO-8859-1")
    )
    parse_error = when(col("is_unclosed"), UNCLOSED_QUOTE).when(
        ~is_valid & lit(is_utf8), INVALID_UTF8
    )
    records = materialize(
        _merge_multiline_records(scanned_lines.join(blocks, _BLOCK))
        .withColumns(
            {
                "record": regexp_replace(decoded_record, r"\r\z", ""),
                "problem": parse_error,
            }
        )
        .withColumn(
            "fields", when(~col("is_unclosed"), _fields(col("record"), keep_empty_text))
        )
        .drop("is_unclosed")
    )
    return records, blocks


def record_error(n_fields: int | None = None) -> Column:
    """Return a record's ``problem``, or a field count error unless it has ``n_fields`` fields (default: header size)."""
    expected_count = array_size("header") if n_fields is None else n_fields
    return coalesce(
        "problem", when(array_size("fields") != expected_count, WRONG_FIELD_COUNT)
    )


def escape_csv_field(text: Column) -> Column:
    """Escape a string as a CSV field, quoting it only if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(f",({_COMPLETE_FIELD_PATTERN})"), 1
    )


def _is_utf8(encoding: str) -> bool:
    try:
        return {"utf-8": True, "iso8859-1": False}[codecs.lookup(encoding).name]
    except LookupError:
        raise ValueError(
            f"the encoding of a CSV file must be utf-8 or latin-1, not {encoding}"
        ) from None


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def _with_start_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins`` by prefix scan. A row maps state ``s`` to ``ends[s]``; its preceding rows map it to ``begins[s]``.

    With two states, a transition preserves the state, flips it, or sets it to a constant. The current state is
    therefore the last one set (or the initial state if none was), toggled once for each subsequent flip.
    """
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    from_outside = col("ends")[_OUTSIDE]
    from_inside = col("ends")[_INSIDE]
    n_flips = col("n_flips")
    flip_flag = (from_outside > from_inside).cast("int")
    last_set = last(
        when(from_outside == from_inside, from_outside + n_flips), ignorenulls=True
    ).over(preceding_window)
    start_states = [
        ((coalesce("last_set", lit(state)) + n_flips - flip_flag) % 2).cast("int")
        for state in _STATES
    ]
    return (
        transitions.withColumn("n_flips", F.sum(flip_flag).over(running_window))
        .withColumn("last_set", last_set)
        .withColumn("begins", array(*start_states))
        .drop("n_flips", "last_set")
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and a running count of record starts, for both possible block start states."""
    line = col("line")
    block_window = Window.partitionBy("task", *_BLOCK).orderBy("position")
    ends_in_quotes = [
        (~text.rlike(_COMPLETE_RECORD_PATTERN)).cast("int")
        for text in (line, concat(lit('"'), line))
    ]
    end_states = when(line.contains('"'), array(*ends_in_quotes)).otherwise(
        lit(list(_STATES))
    )
    record_counts = [
        count_if((col("begins")[state] == _OUTSIDE) & ~_is_blank()).over(block_window)
        for state in _STATES
    ]
    transitions = lines.withColumns(
        {"task": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    transitions = transitions.withColumn("ends", end_states).repartitionById(
        max(lines.rdd.getNumPartitions(), 1), "task"
    )
    is_last = lead("position").over(block_window).isNull()
    return _with_start_states(transitions, block_window).withColumns(
        {"n_begun": array(*record_counts), "is_last": is_last}
    )


def _compute_block_start_states(last_lines: DataFrame) -> DataFrame:
    """Compute each block's start ``state`` and the number of records started before it, from the blocks' last lines."""
    file_window = Window.partitionBy("file").orderBy("block")
    end_states = transform("begins", lambda state: col("ends")[state])
    start_state = col("begins")[_OUTSIDE]
    n_records = col("n_begun")[start_state]
    blocks = _with_start_states(
        last_lines.select(*_BLOCK, "n_begun", end_states.alias("ends")), file_window
    )
    return blocks.select(
        *_BLOCK,
        start_state.alias("state"),
        (F.sum(n_records).over(file_window) - n_records).alias("n_before"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record. Only the lines of multiline records are shuffled."""
    start_state = col("begins")[col("state")]
    lines = lines.select(
        *_BLOCK,
        "position",
        "line",
        (col("n_before") + col("n_begun")[col("state")]).alias("record_no"),
        (start_state == _OUTSIDE).alias("opens"),
        (col("ends")[start_state] == _OUTSIDE).alias("closes"),
    )
    single_line_records = lines.where("opens and closes").where(~_is_blank())
    fragments = lines.where("not (opens and closes)")
    is_unclosed = ~bool_or("closes") | (F.sum(octet_length("line")) > MAX_RECORD_BYTES)
    unclosed_records = (
        fragments.groupBy(*_RECORD)
        .agg(is_unclosed.alias("is_unclosed"))
        .where("is_unclosed")
    )
    sorted_fragments = sort_array(collect_list(struct("block", "position", "line")))
    multiline_records = (
        fragments.join(unclosed_records, _RECORD, "left")
        .groupBy(
            *_RECORD,
            "is_unclosed",
            when(col("is_unclosed"), col("position")).alias("position"),
        )
        .agg(
            F.min("block").alias("block"),
            array_join(sorted_fragments["line"], "\n").alias("line"),
        )
    )
    return single_line_records.unionByName(
        multiline_records, allowMissingColumns=True
    ).select(
        *_BLOCK,
        "record_no",
        col("line").alias("record"),
        isnotnull("is_unclosed").alias("is_unclosed"),
    )


def _fields(record: Column, keep_empty_text: bool) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_null = field == "" if keep_empty_text else field.isin("", '""')
        return when(is_null, None).when(field.like('"%"'), unescaped).otherwise(field)

    return transform(
        when(record.contains('"'), split_raw_fields(record)).otherwise(
            split(record, ",")
        ),
        unquote,
    )
