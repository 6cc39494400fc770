"""Read tables as file streams and run streaming queries until all available data is processed."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pricelens import schemas
from pricelens.operators.joins import find_hot_keys
from pricelens.sources.csv_tables import is_csv
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.files import FileSystemPath, input_files
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.stores import AppendStore, UpsertStore
from pricelens.sources.tables import Inputs, Tables
from pricelens.streaming.seen_ids import deduplicate_by_id

# By default, a backlog is split into _MIN_BATCHES micro-batches, or more if they would exceed the per-core file limit.
_MIN_BATCHES = 3
_MAX_FILES_PER_CORE = 4

# State grows with the number of keys seen, so keep it on disk rather than on the heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects an aggregation after a custom stateful operator, as a watermark could drop rows between them.
# No stream here uses a watermark.
_NO_WATERMARK = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_state_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, else the core count (at least Spark's default on a cluster).

    A cluster may start with few cores and scale up, but a checkpoint's partition count is fixed at creation.
    """
    with _SETTINGS_LOCK:
        configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        effective_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    sc = spark.sparkContext
    if configured_partitions is not None:
        return effective_partitions
    is_local_mode = sc.master.partition("[")[0] == "local"
    return (
        sc.defaultParallelism
        if is_local_mode
        else max(sc.defaultParallelism, effective_partitions)
    )


class StreamJob:
    """Manages the inputs, output directory and checkpoint of one streaming job.

    ``state_partitions`` only takes effect when the checkpoint is created. Choose it for the eventual state size.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output: str | None,
        name: str,
        files_per_batch: int | None,
        state_partitions: int | None = None,
    ) -> None:
        if state_partitions is not None and state_partitions < 1:
            raise ValueError("the state needs at least one partition")
        self.spark = spark
        self.tables = Tables(spark, inputs)
        self.output = resolve_output_folder(spark, output)
        self.partitions = state_partitions or default_state_partitions(spark)
        self._progress = f"{self.output}/streams/{name}"
        self._files_per_batch = files_per_batch
        self._cores = spark.sparkContext.defaultParallelism

    def read(self, table: str) -> DataFrame:
        """Read a table as a stream.

        Parquet directories and the committed batches of an append store are streamed in place. For any other
        input, rows with new ids are staged as backlog files, so that they are also processed in micro-batches.
        """
        source = self.tables.source(table)
        schema = schemas.TABLE_SCHEMAS[table]
        df = self.tables.read(table)
        if not self._is_watched(table):
            backlog = AppendStore(
                self.spark, f"{self._progress}/backlog/{table}", schema
            )
            new_df = df.join(backlog.read(), schema.names[0], "left_anti")
            backlog.append(
                new_df, rows_per_file=ceil(df.count() / (_MIN_BATCHES * self._cores))
            )
            source = backlog.committed_path()
            df = backlog.read()
        elif store := self.tables.store(table):
            source = store.committed_path()
        default_files_per_batch = min(
            ceil(len(input_files(df)) / _MIN_BATCHES), _MAX_FILES_PER_CORE * self._cores
        )
        reader = self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self._files_per_batch or max(default_files_per_batch, 1),
            # By default Spark ignores a file that is more than a week older than the newest.
            maxFileAge="36500d",
        )
        return reader.parquet(source).select(schema.names)

    def preview(self, table: str) -> DataFrame:
        """Sample about one micro-batch of a table's files as a static DataFrame, to profile a typical batch."""
        df = self.tables.read(table)
        files = input_files(df)
        step = len(files) // (_MAX_FILES_PER_CORE * self._cores)
        if step <= 1 or not self._is_watched(table):
            return df
        sampled_files = (unquote(files[index]) for index in range(0, len(files), step))
        return self.spark.read.schema(df.schema).parquet(*sampled_files)

    def _is_watched(self, table: str) -> bool:
        source = self.tables.source(table)
        if (
            not isinstance(source, str)
            or is_csv(source)
            or FileSystemPath(self.spark, source).is_file()
        ):
            return False
        store = self.tables.store(table)
        if isinstance(store, UpsertStore):
            raise ValueError(
                f"{source} cannot be read as a stream, because its rows may be revised"
            )
        return store is None or (isinstance(store, AppendStore) and store.exists())

    def log(self, table: str) -> FetchLog:
        """Read ``shop_pages`` or ``rival_pages`` as a streaming fetch log."""
        profile = self.tables.profile(table)
        return FetchLog(self.read(table), profile)

    def without_copies(self, fetches: DataFrame, table: str) -> DataFrame:
        """Deduplicate a log-derived stream by ``fetch_id``, keeping the first row however late duplicates arrive."""
        return deduplicate_by_id(self.thin_out_copies(fetches, table), "fetch_id")

    def thin_out_copies(self, fetches: DataFrame, table: str) -> DataFrame:
        """Drop most duplicates map-side if any ``fetch_id`` is a hot key.

        Exact deduplication must still follow; on its own it would shuffle all of a fetch's duplicates to one task.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(np.unique(batch["fetch_id"], return_index=True)[1])

        hot_keys = find_hot_keys(self.preview(table), ["fetch_id"])
        return (
            fetches.mapInArrow(deduplicate_batches, fetches.schema)
            if hot_keys
            else fetches
        )

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Run the stream from its checkpoint until all available files are processed."""
        writer = writer.option(
            "checkpointLocation", f"{self._progress}/checkpoint"
        ).trigger(availableNow=True)
        with _SETTINGS_LOCK:
            settings = {
                key: self.spark.conf.get(key, value)
                for key, value in _STATE_SETTINGS.items()
            }
            with _temporary_conf(
                self.spark,
                settings
                | _NO_WATERMARK
                | {_SHUFFLE_PARTITIONS_KEY: str(self.partitions)},
            ):
                query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append_to(self, stream_df: DataFrame, table: str) -> DataFrame:
        """Append a stream's rows to a table with exactly-once semantics, and return the table."""
        path = f"{self.output}/{table}"
        self.catch_up(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def keep_up_to_date(
        self, aggregated_df: DataFrame, table: str, keys: list[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation's changed rows into a table on each micro-batch, and return the table."""
        store = UpsertStore(
            self.spark, f"{self.output}/{table}", aggregated_df.schema, keys
        )
        self.catch_up(
            aggregated_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: store.upsert(batch_df)
            )
        )
        return store.read()
