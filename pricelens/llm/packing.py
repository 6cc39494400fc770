"""Pack tokenized documents into fixed-length training sequences, with few splits and little padding."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from pricelens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    iter_text_chunks,
)
from pricelens.llm.frames import with_salt
from pricelens.llm.tokenizing import Encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
# Tokenization uses more memory per byte than other text processing.
_CHUNK_BYTES = 1 << 20


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run first-fit bin packing on the items in the given order, and return their bins and offsets.

    The remaining bin capacities are the leaves of a tournament tree whose internal nodes hold the maximum of their
    children, so finding and updating the first bin that fits takes logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    capacity_tree = [capacity] * (2 * n_leaves)
    bins = []
    offsets = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (capacity_tree[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - capacity_tree[node])
        capacity_tree[node] -= length
        while node := node // 2:
            capacity_tree[node] = max(
                capacity_tree[2 * node], capacity_tree[2 * node + 1]
            )
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    *,
    group_text_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the token ids using first-fit decreasing.

    A document is split only if it exceeds the sequence length. Pieces are partitioned by a seeded hash of their
    content into groups of about ``group_text_bytes`` of text, and each group is packed independently.
    Heavily duplicated rows are salted first to avoid skewed groups.

    Args:
        tokenizer: the JSON definition, see :func:`~pricelens.llm.tokenizing.read_tokenizer`.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (unsigned 32-bit, little-endian), ``sequence_id`` and ``offset``. Offsets are contiguous; sequence ids
    may have gaps. A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows
    with a null id, and extra columns are ignored. The output is deterministic regardless of input partitioning.
    Empty input yields no pieces.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    texts = documents.select("doc_id", "text")
    n_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 1
    )
    n_groups = math.ceil(n_bytes / group_text_bytes)
    piece_schema = f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}"
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, n_ids = encoder.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(n_ids), end_id)
            # Use 16-bit ids when the vocabulary fits, to reduce shuffle size.
            ids = ids.astype(
                "<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4"
            )
            yield _split_into_pieces(
                chunk.select(["salt", "doc_id"]), ids, n_ids + 1, sequence_length
            )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        lengths = np.asarray(group["length"])
        bins, offsets = first_fit(lengths.tolist(), sequence_length)
        id_bytes, _ = text_bytes(group["ids"].combine_chunks())
        ids = id_bytes.view(f"<u{len(id_bytes) // lengths.sum()}").astype("<u4")
        packed_columns = {
            "ids": _to_binary_array(ids, lengths),
            "sequence_id": np.array(bins) * n_groups + group["group"][0].as_py(),
            "offset": np.array(offsets),
        }
        return pa.table(
            {name: group[name] for name in ("doc_id", "start", "length", "doc_tokens")}
            | packed_columns
        )

    return (
        with_salt(texts, "doc_id", "salt")
        .mapInArrow(tokenize_and_split, f"salt long, {piece_schema}")
        .withColumn(
            "group",
            pmod(xxhash64(lit(seed), "doc_id", "salt", "start", "ids"), lit(n_groups)),
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{piece_schema}, sequence_id long, offset long")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble packed pieces into rows of ``sequence_id``, ``ids`` (padded), ``n_tokens`` and ``piece_offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    padding = lit(pad_id.to_bytes(4, "little"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * sequence_length, padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
        )
    )


def _split_into_pieces(
    batch: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in batch.column_names},
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": _to_binary_array(ids, lengths),
        }
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(lengths_to_offsets(lengths) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    )
