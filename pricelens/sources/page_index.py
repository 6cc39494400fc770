"""Batched reads of a fetch log, where the number of pages read does not grow with the number of batches.

An index from batch keys to log files is built from the key column alone. A file that no batch needs is never opened
again, and one needed by only a few batches is read directly by those batches. However, a log is usually ordered by
time, so most files contain rows from every batch. The required pages from those files are staged once, unparsed, in a
scratch folder partitioned by batch.
"""

from functools import reduce
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_set,
    lit,
    size,
    xxhash64,
)

from pricelens.operators.joins import skew_join
from pricelens.sources import fetch_log
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import materialize, create_scratch_folder
from pricelens.sources.sinks import create_partitioned_writer

# Staging a file reads its pages twice, so it pays off only if more than this many batches need the file.
_MAX_DIRECT_READS = 2
# Approximate number of file hashes in the IN filter of each scan.
_FILES_PER_SCAN = 20_000


class PageIndex:
    """An index of the log files that hold each batch's fetches, given a plan with one ``batch_no`` per distinct key.

    A log that is not file-backed has no file metadata and is treated as a single file.
    """

    def __init__(self, log: FetchLog, batch_plan: DataFrame, key: str = "url") -> None:
        self._log = log
        self._spark = batch_plan.sparkSession
        self._rows = log.rows.withColumns(
            {"_file": _file_hash(log.rows), "_key": xxhash64(key)}
        )
        self._plan = batch_plan.select(xxhash64(key).alias("_key"), "batch_no")
        self._is_short = batch_plan.count() <= fetch_log.MAX_BROADCAST_URLS
        self._dealt = create_scratch_folder(self._spark)

        file_batches = self._with_batch(self._rows.select("_file", "_key"))
        self._files = materialize(
            file_batches.groupBy("_file").agg(collect_set("batch_no").alias("batches"))
        )
        for pages in self._scans(size("batches") > _MAX_DIRECT_READS):
            batched_pages = self._with_batch(pages).select(
                *log.rows.columns, "batch_no"
            )
            create_partitioned_writer(batched_pages, ["batch_no"]).mode(
                "append"
            ).parquet(self._dealt)

    def log_of(self, batch_no: int) -> FetchLog:
        """Return a subset of the log that contains at least all fetches of the given batch."""
        columns = self._log.rows.columns
        partition_path = f"{self._dealt}/batch_no={batch_no}"
        dfs = self._scans(
            (size("batches") <= _MAX_DIRECT_READS) & array_contains("batches", batch_no)
        )
        if FileSystemPath(self._spark, partition_path).exists():
            dfs.append(
                self._spark.read.schema(self._log.rows.schema).parquet(partition_path)
            )
        dfs = [df.select(columns) for df in dfs or [self._rows.limit(0)]]
        return self._log.with_rows(reduce(DataFrame.union, dfs))

    def _with_batch(self, df: DataFrame) -> DataFrame:
        return (
            df.join(broadcast(self._plan), "_key")
            if self._is_short
            else skew_join(df, self._plan, ["_key"])
        )

    def _scans(self, file_filter: Column) -> list[DataFrame]:
        """Return scans of the matching files. Spark prunes all other files from its listing without opening them."""
        hashes = [
            f"{file_hash}L"
            for (file_hash,) in self._files.where(file_filter).select("_file").collect()
        ]
        n_scans = ceil(len(hashes) / _FILES_PER_SCAN)
        return [
            self._rows.where(f"_file in ({', '.join(hashes[scan_no::n_scans])})")
            for scan_no in range(n_scans)
        ]


def _file_hash(df: DataFrame) -> Column:
    try:
        return xxhash64(df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return lit(0).cast("long")
