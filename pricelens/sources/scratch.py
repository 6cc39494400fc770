"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.files import FileSystemPath


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='pricelens-')}")
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder, defaulting to a new path under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, to be deleted on application exit."""
    return _create_folder_with_cleanup(spark)[0]


def _create_folder_with_cleanup(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    path = f"{get_shared_folder(spark)}/scratch-{uuid4().hex}"
    return path, FileSystemPath(spark, path).create_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once, write them as a Parquet table in the shared folder, and return that table.

    This truncates the lineage like a checkpoint. In addition, later steps benefit from column
    pruning, and Spark knows the table's actual size when it decides whether to broadcast it.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationState:
    """A scratch table that is replaced on each iteration, so that only its latest version uses storage."""

    def __init__(self) -> None:
        self._remove_latest = lambda: None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows like :func:`materialize`, then delete the previous version, which they may depend on."""
        path, cleanup = _create_folder_with_cleanup(rows.sparkSession)
        materialized_df = _write_and_read_back(rows, path)
        self._remove_latest()
        self._remove_latest = cleanup
        return materialized_df
