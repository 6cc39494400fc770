"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    log,
    octet_length,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricelens.llm.chat import format_conversations, parse_conversations
from pricelens.llm.decontamination import find_contamination
from pricelens.llm.embedding_dedup import find_embedding_duplicates
from pricelens.llm.importance import HashedNgrams, importance_sample
from pricelens.llm.jaccard_join import jaccard_join
from pricelens.llm.kneser_ney import score_documents, train_language_model
from pricelens.llm.language_id import (
    identify_languages,
    extract_language_signals,
    train_text_model,
)
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.merkle import Manifest
from pricelens.llm.packing import pack_documents
from pricelens.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from pricelens.llm.sharding import assign_kd_shards
from pricelens.llm.tokenizing import read_tokenizer
from pricelens.llm.top_k_search import (
    build_block_index,
    quantize_embeddings,
    top_k_search,
)
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing for some word substitutions."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus, and with an add-one unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = train_language_model(documents.where(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any run of three or more lines that appears earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors with a cosine similarity of at least 0.93, keeping the first of each cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, then compute digests of its turns and the text its loss mask selects.

    Partial digests cannot be merged, so a conversation that was split into parts is concatenated before hashing.
    """

    def compute_digest(text: Column) -> Column:
        parts = sort_array(
            collect_list(when(~is_whole, struct("part", text.alias("text"))))
        )
        return coalesce(
            F.max(when(is_whole, sha2(text, 256))),
            sha2(array_join(parts["text"], ""), 256),
        )

    is_whole = col("is_whole")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        parse_conversations(format_conversations(turns))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            compute_digest(array_join(lines, "")).alias("turns_sha256"),
            F.sum(length("loss_text")).alias("loss_chars"),
            compute_digest(col("loss_text")).alias("loss_sha256"),
            F.sum(length("formatted")).alias("formatted_chars"),
            bool_or("rewrites_history").alias("rewrites_history"),
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by language, length and line count into 24 shards of roughly equal byte size.

    A document's size is its text bytes plus 8 for its id. Identical texts are co-located as far as shard balance
    allows, so they are all assigned their minimum ``lang`` value.
    """
    text = coalesce("text", lit(""))
    features = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        (octet_length(text).cast("long") + 8).alias("size"),
        size(split(text, "\n")).alias("n_lines"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    features = materialize(features)
    languages = features.groupBy("text_crc32").agg(F.min("lang").alias("lang"))
    features = materialize(skew_join(features.drop("lang"), languages, ["text_crc32"]))
    shards = assign_kd_shards(
        features,
        ["lang", log("size"), log("n_lines")],
        "size",
        n_shards=24,
        group="text_crc32",
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``), training on the documents.

    Pages are classified by text, markup and URL. Documents are classified by text, with ``source`` as the host.
    """
    documents = read_table(spark, data_dir, "documents")
    signals = documents.select(
        "doc_id", "text", col("source").alias("host")
    ).unionByName(
        extract_language_signals(read_table(spark, data_dir, "pages")),
        allowMissingColumns=True,
    )
    model = train_text_model(documents)
    return identify_languages(
        signals,
        model,
        ["doc_id", "page_id"],
        host_column="host",
        declared_column="declared",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(
        build_block_index(vectors),
        vectors.where(col("vec_id") % 50 == 0),
        k=5,
        skip_own_id=True,
    )


def manifest_audit(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify a replica against the documents' binary Merkle tree, grouped by language, with a digest of each proof."""
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    results = Manifest(documents, DOCUMENT_FIELDS, key="doc_id", group="lang").verify(
        replica
    )
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    doc_id = col("key").alias("doc_id")
    return results.select(
        doc_id, "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and sample 10% of those with at least 20 words."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    sample = importance_sample(
        documents,
        benchmark,
        10,
        HashedNgrams(1, 1, n_buckets=10_000),
        min_words=20,
        seed=2024,
    )
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
