"""Persistent Parquet tables with atomic commits.

Each write is staged in a hidden directory, given a commit marker, and then renamed into place. The marker is an empty
file whose name records the directory's size in bytes, and readers skip directories that lack the marker or any of
those bytes. A write therefore stays invisible while an object store renames it file by file, or while the store is
being copied, regardless of file arrival order. A store supports one writer at a time, and no job ever deletes from it.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import islice, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from pricelens.operators.picking import get_last_per_key
from pricelens.schemas import LONG
from pricelens.sources.files import FileSystemPath
from pricelens.sources.sinks import create_partitioned_writer

_VERSION_DIGITS = 8
_COMMIT_MARKER_PREFIX = "_COMMITTED-"
# Directory name suffix of a compacted version, which supersedes all earlier versions.
COMPLETE_SUFFIX = "-complete"


class VersionedStore:
    """A directory with one numbered subdirectory per version. Uncommitted version numbers are skipped."""

    prefix: str

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._committed: set[str] = set()
        self._reported: set[str] = set()

    def exists(self) -> bool:
        """Return whether the store has a committed version."""
        return bool(self._last_change())

    def is_begun(self) -> bool:
        """Return whether the path is this type of store, rather than a table with partitions like ``batch=20250317``."""
        versions = list(map(self._number, self._folders()))
        return bool(versions) and (
            1 in versions
            or FileSystemPath(
                self.spark, f"{self.path}/*/{_COMMIT_MARKER_PREFIX}*"
            ).matches_any()
        )

    def numbers(self) -> list[int]:
        """Return all committed version numbers in order."""
        return list(map(self._number, self._changes()))

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(map(self._number, self._last_change()), default=0)

    def label(self) -> str | None:
        """Return the label after the number in the latest version's name, or None if nothing is committed."""
        return next(
            (
                name[len(self.prefix) + _VERSION_DIGITS + 1 :]
                for name in self._last_change()
            ),
            None,
        )

    def adopt(self) -> list[int]:
        """Backfill commit markers in a store written without them, and return the affected version numbers.

        The caller must ensure that those versions are complete. Only versions before the first marked one qualify, as
        any later unmarked one is a partial write. Markers are written newest first, so an interrupted call can be retried.
        """
        unmarked_dirs = list(
            takewhile(lambda name: not self._marked_sizes(name), self._folders())
        )
        for name in reversed(unmarked_dirs):
            self._seal(name)
        return list(map(self._number, unmarked_dirs))

    def _number(self, name: str) -> int:
        return int(name.removeprefix(self.prefix)[:_VERSION_DIGITS])

    def _folders(self) -> list[str]:
        return FileSystemPath(self.spark, self.path).names(
            self.prefix + "[0-9]" * _VERSION_DIGITS + "*"
        )

    def _changes(self) -> list[str]:
        return list(filter(self._is_committed, self._folders()))

    def _last_change(self) -> list[str]:
        return next(
            ([name] for name in reversed(self._folders()) if self._is_committed(name)),
            [],
        )

    def _since_complete(self) -> list[str]:
        names = []
        for name in filter(self._is_committed, reversed(self._folders())):
            names.insert(0, name)
            if name.endswith(COMPLETE_SUFFIX):
                break
        return names

    def _marked_sizes(self, name: str) -> list[int]:
        markers = FileSystemPath(self.spark, f"{self.path}/{name}").names(
            f"{_COMMIT_MARKER_PREFIX}*"
        )
        return [
            int(size)
            for marker in markers
            if (size := marker.removeprefix(_COMMIT_MARKER_PREFIX)).isdigit()
        ]

    def _size(self, name: str) -> int:
        return FileSystemPath(self.spark, f"{self.path}/{name}").size()

    def _seal(self, name: str) -> None:
        FileSystemPath(
            self.spark, f"{self.path}/{name}/{_COMMIT_MARKER_PREFIX}{self._size(name)}"
        ).write_text("")

    def _is_committed(self, name: str) -> bool:
        if name not in self._committed:
            if any(size <= self._size(name) for size in self._marked_sizes(name)):
                self._committed.add(name)
            elif name not in self._reported:
                self._reported.add(name)
                logging.getLogger(__name__).warning(
                    "%s/%s is not whole, and is passed over", self.path, name
                )
        return name in self._committed

    def _staging_name(self) -> str:
        return f"_staging/{uuid4().hex}"

    def _stage(self, writer: DataFrameWriter) -> str:
        name = self._staging_name()
        writer.parquet(f"{self.path}/{name}")
        return name

    def _commit(self, staging_dir: str, suffix: str = "") -> str:
        self._seal(staging_dir)
        version = max(map(self._number, self._folders()), default=0) + 1
        name = f"{self.prefix}{version:0{_VERSION_DIGITS}d}{suffix}"
        FileSystemPath(self.spark, f"{self.path}/{staging_dir}").move_to(
            f"{self.path}/{name}"
        )
        self._committed.add(name)
        return name

    def _glob(self, names: Sequence[str]) -> str:
        """Build an absolute glob that matches exactly the given version directories."""
        return f"{FileSystemPath(self.spark, self.path).exact_glob()}/{{{','.join(names)}}}"

    def _read(
        self, names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not names:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*(f"{self.path}/{name}" for name in names))
            .select(schema.names)
        )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


class AppendStore(VersionedStore):
    """An append-only table that is committed one batch at a time.

    On file systems with atomic renames, any Parquet reader can open it as a table partitioned by ``batch``.
    """

    prefix = "batch="

    def read(self, after_batch: int = 0) -> DataFrame:
        """Read the batches committed after ``after_batch`` (all by default). A missing store has no rows."""
        return self._read(
            [name for name in self._changes() if self._number(name) > after_batch]
        )

    def committed_path(self) -> str | None:
        """Return a glob of the currently committed batches for any Spark reader, or None if there are none."""
        return self._glob(names) if (names := self._changes()) else None

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single batch."""
        return self._read([f"{self.prefix}{batch_no:0{_VERSION_DIGITS}d}"])

    def _highest_line_no(self) -> int:
        """Return the maximum ``line_no``. It increases across batches, so scan backwards until one is non-empty."""
        newest_first = filter(self._is_committed, reversed(self._folders()))
        batches_to_read = 1
        while names := list(islice(newest_first, batches_to_read)):
            if (
                max_line_no := self._read(names).agg(F.max("line_no")).first()[0]
            ) is not None:
                return max_line_no
            batches_to_read *= 2
        return 0

    def append(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Append a batch and return it as stored. ``rows_per_file`` caps the row count of each output file.

        If the store has a ``line_no`` column and ``df`` does not, the new rows are numbered after all existing rows.
        """
        if "line_no" in self.schema.names and "line_no" not in df.columns:
            df = df.withColumn(
                "line_no", monotonically_increasing_id() + (self._highest_line_no() + 1)
            )
        writer = df.select(self.schema.names).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        return self._read([self._commit(self._stage(writer))])

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], checked_up_to: int = 0
    ) -> DataFrame:
        """Idempotently append the rows whose keys are not yet stored.

        Batches up to and including ``checked_up_to`` are not rescanned; the caller must have excluded their keys.
        """
        return self.append(
            df.join(
                self.read(checked_up_to).select(*keys).distinct(),
                list(keys),
                "left_anti",
            )
        )


class SnapshotStore(VersionedStore):
    """A table written as full snapshots. Readers see the previous version until the new one is committed."""

    prefix = "version-"

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(self._last_change())

    def committed_path(self) -> str | None:
        """Return the latest version's directory, which any Parquet reader can open."""
        return next((f"{self.path}/{name}" for name in self._last_change()), None)

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        label: str = "",
    ) -> DataFrame:
        """Write a new version and return it. If ``check`` raises on the staged data, nothing is committed."""
        return self.publish_with(
            create_partitioned_writer(df, partition_by), check, label
        )

    def publish_with(
        self,
        writer: DataFrameWriter,
        check: Callable[[DataFrame], None] | None = None,
        label: str = "",
    ) -> DataFrame:
        """Like :meth:`publish`, but use a writer whose file layout the caller has already configured."""
        staging_dir = self._stage(writer)
        if check:
            check(self._read([staging_dir]))
        return self._read([self._commit(staging_dir, label and f"-{label}")])


class UpsertStore(VersionedStore):
    """A merge-on-read table with one row per key, suited to frequent small updates.

    An upsert writes only its own rows, and readers take each key from its latest batch. Periodically
    an upsert compacts the whole table instead, so that readers can skip all earlier batches.
    """

    prefix = "upsert-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._live_rows()).select(self.schema.names)

    def committed_path(self) -> str | None:
        """Return a glob of the batches from the last compaction on, superseded rows included; None if there are none."""
        return self._glob(names) if (names := self._since_complete()) else None

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the given rows, which must have unique keys."""
        df = df.select(
            *self.schema.names, lit(self.last_number() + 1).cast(LONG).alias("batch_no")
        )
        if len(self._since_complete()) < self.compact_after:
            self._commit(self._stage(df.write))
        else:
            self._commit(
                self._stage(self._latest(df.unionByName(self._live_rows())).write),
                COMPLETE_SUFFIX,
            )

    def _live_rows(self) -> DataFrame:
        return self._read(
            self._since_complete(),
            StructType([*self.schema, StructField("batch_no", LONG)]),
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_last_per_key(df, self.keys, "batch_no")
