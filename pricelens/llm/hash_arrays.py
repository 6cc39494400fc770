"""A read-only lookup table from hashes to rows of counts, stored as sorted arrays in memory-mapped files."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_extract

from pricelens.llm.arrays import hash_rows, lengths_to_offsets, run_starts
from pricelens.sources.files import FileSystemPath

_SLOTS = 1 << 15
# Per-table limit. Linux allows about 65,000 memory mappings per process.
MAX_MAPPED_FILES = 8192
# Per-table limit. Larger tables are never copied to the workers.
MAX_COPIED_BYTES = 2 << 30


class HashArrays:
    """A sharded hash table with one file per shard, including empty shards.

    Some bits of a 64-bit hash select the shard, 15 select a slot, and 32 are stored as the remainder. Each file
    holds the slot offsets, the sorted remainders and their value rows, which are dictionary-encoded because few
    are distinct. An entry takes five or six bytes. For a shard with a million entries, the false positive rate
    is about one in a hundred million lookups.
    """

    def __init__(self, uri: str, n_shards: int, n_values: int) -> None:
        self.uri = uri
        self.n_shards = n_shards
        self.n_values = n_values
        self._mapped = {}

    @property
    def is_mounted(self) -> bool:
        """Whether workers can open the folder directly. Other storage is accessed only through Spark."""
        return urlparse(self.uri).scheme == "file"

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash, using the narrowest dtype for faster sorting."""
        return (hashes % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write one shard of a mounted table. See :func:`serialize_shard`.

        The write is atomic and idempotent: a retried task writes the same bytes.
        """
        temp_path = self._local_folder() / f"attempt-{uuid4().hex}"
        temp_path.write_bytes(serialize_shard(hashes, values))
        temp_path.replace(temp_path.with_name(f"shard={shard}"))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one array per value column, with zeros for missing hashes."""
        values = np.zeros((self.n_values, len(hashes)), np.int64)
        shards = self.shard_of(hashes)
        order = np.argsort(shards, kind="stable")
        for query_indices in np.split(order, run_starts(shards[order]))[1:]:
            rows, _, slots, remainders, codes = self._arrays(
                int(shards[query_indices[0]])
            )
            if len(remainders):
                entry_indices, is_present = _binary_search(
                    hashes[query_indices], slots, remainders
                )
                values[:, query_indices[is_present]] = rows[
                    :, codes[entry_indices[is_present]]
                ]
        return values

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows, as one array per value column, and the number of hashes with each row."""
        return self._arrays(shard)[:2]

    def one_shard(self, shard: int, content: bytes | None) -> "HashArrays":
        """Return a table for lookups in one shard from :func:`shard_rows`. The shard is released with that table."""
        table = HashArrays(self.uri, self.n_shards, self.n_values)
        table._mapped[shard] = (
            self._map(shard) if content is None else self._parsed(content)
        )
        return table

    def _arrays(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self._mapped:
            if len(self._mapped) == MAX_MAPPED_FILES:
                self._mapped.popitem()
            self._mapped[shard] = self._map(shard)
        return self._mapped[shard]

    def _local_folder(self) -> Path:
        folder = unquote(urlparse(self.uri).path)
        if not self.is_mounted:
            folder = SparkFiles.get(os.path.basename(folder))
        if not os.path.isdir(folder):
            raise FileNotFoundError(f"this worker cannot see {self.uri}")
        return Path(folder)

    def _map(self, shard: int) -> tuple[np.ndarray, ...]:
        path = self._local_folder() / f"shard={shard}"
        path = next(path.glob("part-*"), path)
        if not path.is_file():
            raise FileNotFoundError(f"shard {shard} of {self.uri} is missing")
        with pa.memory_map(str(path)) as file:
            return self._parsed(file.read_buffer())

    def _parsed(self, content: bytes | pa.Buffer) -> tuple[np.ndarray, ...]:
        offset = 0

        def read(dtype: str | np.dtype, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(content, dtype, count, offset)
            offset += array.nbytes
            return array

        n_hashes, n_rows = read("<i8", 2).tolist()
        rows = read("<i8", self.n_values * n_rows).reshape(self.n_values, n_rows)
        frequencies, slots, remainders = (
            read("<i8", n_rows),
            read("<u4", _SLOTS + 1),
            read("<u4", n_hashes),
        )
        return (
            rows,
            frequencies,
            slots,
            remainders,
            read(np.min_scalar_type(n_rows), n_hashes),
        )


def create_hash_arrays(
    spark: SparkSession, folder: str, name: str, n_shards: int, n_values: int
) -> HashArrays:
    """Create an empty table in a new subfolder for tasks to populate."""
    location = FileSystemPath(spark, f"{folder}/{name}-{uuid4().hex}")
    location.create_folder()
    return HashArrays(location.uri(), n_shards, n_values)


def serialize_shard(hashes: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize a shard from its hashes, sorted in ascending order, and one array per value column."""
    _, unique_indices, codes = np.unique(
        hash_rows(values), return_index=True, return_inverse=True
    )
    parts = (
        np.array([len(hashes), len(unique_indices)], "<i8"),
        np.ascontiguousarray(values[:, unique_indices], "<i8"),
        np.bincount(codes).astype("<i8"),
        lengths_to_offsets(np.bincount(_slot(hashes), minlength=_SLOTS)).astype("<u4"),
        _remainder(hashes),
        codes.astype(np.min_scalar_type(len(unique_indices))),
    )
    return b"".join(part.tobytes() for part in parts)


def write_shard_files(shards: DataFrame, table: HashArrays) -> None:
    """Write (``shard``, ``content``) rows to any Spark-supported storage, as one file per shard partition.

    The text writer preserves the raw bytes. Its trailing newline follows the last array and is ignored on read.
    """
    files = shards.select("shard", col("content").cast("string"))
    files.write.mode("append").partitionBy("shard").text(
        unquote(table.uri), compression="none"
    )


def fits_on_worker(spark: SparkSession, table: HashArrays) -> bool:
    """Return whether a fully written table is small enough for each worker to memory-map in full."""
    if table.n_shards > MAX_MAPPED_FILES:
        return False
    return (
        table.is_mounted
        or FileSystemPath(spark, unquote(table.uri)).size() <= MAX_COPIED_BYTES
    )


def distribute_to_workers(spark: SparkSession, table: HashArrays) -> None:
    """Copy a fully written table to every worker if it is not mounted and passes :func:`fits_on_worker`."""
    if not table.is_mounted and fits_on_worker(spark, table):
        spark.sparkContext.addFile(table.uri, recursive=True)


def shard_rows(spark: SparkSession, table: HashArrays) -> DataFrame:
    """Return one row per ``shard`` with its file ``content``, which is null if workers can memory-map the file."""
    shards = spark.range(table.n_shards).toDF("shard")
    if table.is_mounted or fits_on_worker(spark, table):
        return shards.withColumn("content", lit(None).cast("binary"))
    files = spark.read.load(unquote(table.uri), "binaryFile", recursiveFileLookup=True)
    indexed = files.withColumn(
        "shard",
        regexp_extract("path", r"/shard=(\d+)(/part-[^/]*)?$", 1).try_cast("long"),
    )
    if missing := shards.join(indexed.select("shard"), "shard", "left_anti").first():
        raise FileNotFoundError(f"shard {missing.shard} of {table.uri} is missing")
    return indexed.where(isnotnull("shard")).select("shard", "content")


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def _remainder(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(17)).astype("<u4")


def _binary_search(
    hashes: np.ndarray, slots: np.ndarray, remainders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search within each hash's slot. Return the candidate indices and a match mask."""
    slot = _slot(hashes)
    query_remainders = _remainder(hashes)
    indices = slots[slot].astype(np.int64)
    size = slots[slot + 1] - indices
    for _ in range(int(size.max()).bit_length()):
        half = size >> 1
        indices += half * (
            remainders.take(indices + half, mode="clip") <= query_remainders
        )
        size -= half
    return indices, (size > 0) & (
        remainders.take(indices, mode="clip") == query_remainders
    )
