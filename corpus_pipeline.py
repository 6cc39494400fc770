"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage processes texts of any length without
truncation and handles empty DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from pricelens.llm.decontamination import decontaminate
from pricelens.llm.frames import document_key, exclude_documents
from pricelens.llm.jaccard_join import drop_near_duplicates
from pricelens.llm.language_id import identify_languages, train_text_model
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.packing import pack_documents
from pricelens.llm.queries import END_ID, TOKENIZER_FILE, read_table
from pricelens.llm.tokenizing import read_tokenizer
from pricelens.sources.scratch import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Minimum similarity for two documents to count as near-duplicates.
SIMILARITY_THRESHOLD = 0.8


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches, since their buffers are off-heap. An existing session setting takes precedence."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "3m")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the corpus's ``lang`` column.

    Texts that are null, empty, without letters or tied between two languages are dropped. Rows with a null id,
    ``lang`` or ``source`` are classified normally, and duplicate rows get the same result. If no text with letters
    has a ``lang`` label, there is no training data and all rows are kept.
    """
    _set_default_arrow_batch_size(spark)
    model = train_text_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(
        docs, model, [document_key().alias("key")], host_column="source"
    )
    return exclude_documents(docs, predictions.where("not accepted").select("key"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, recompute ``n_chars``, and drop documents left with too little text.

    A document that loses at least 80% of its characters is a near-duplicate. It is dropped here because the next
    stage would see only the parts that differ.

    Each passage is kept in the document with the lowest id (nulls last). Null and empty texts are unchanged, and
    rows with the same id and text are not deduplicated against each other.
    """
    other_columns = struct(
        *(docs[f"`{name}`"] for name in docs.drop("text").columns)
    ).alias("others")
    cleaned = remove_repeated_lines(
        docs.select(
            "doc_id", "text", other_columns, length("text").alias("full_length")
        )
    )
    has_enough_text = col("text").rlike(r"\S") & (
        length("text") > (1 - SIMILARITY_THRESHOLD) * col("full_length")
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned.where((col("n_removed_lines") == 0) | has_enough_text).select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 over five-word shingles).

    The lowest id is kept, and duplicate rows are reduced to one. Rows with a null id or no words are always kept.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=SIMILARITY_THRESHOLD)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark.

    Null and empty texts are kept, as are all rows if the benchmark is empty. Rows with a null id and duplicate
    rows are checked by their text.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its ids.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only the end
    token, and chunks of equal length are placed in id order.
    """
    _set_default_arrow_batch_size(spark)
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), END_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    The original session configuration is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    was_configured = spark.conf.get(_ARROW_BATCH_BYTES, None) is not None
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        if not was_configured:
            spark.conf.unset(_ARROW_BATCH_BYTES)
    return docs
