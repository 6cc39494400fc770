"""Restartable pipeline for discovery, product details and competitor lookup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from pricelens.operators.errors import write_errors
from pricelens.operators.joins import skew_join
from pricelens.operators.picking import get_first_per_key
from pricelens.plans.catalogue.details import scrape_details
from pricelens.plans.catalogue.discovery import Discovery
from pricelens.plans.competitors.lookup import look_up_prices
from pricelens.plans.current_rows import get_distinct_product_numbers
from pricelens.schemas import (
    CATALOGUE_SCHEMA,
    LISTING_COLUMNS,
    LOOKUP_SCHEMA,
    LONG,
    PRODUCT_SCHEMA,
    TEXT,
    TIMESTAMP,
    require_columns,
    schema,
)
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.sinks import write_table
from pricelens.sources.sites import LOOKUP_SITE
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

# Output schema of each stage, in execution order.
STAGE_SCHEMAS: dict[str, StructType] = {
    "discovery": CATALOGUE_SCHEMA,
    "details": PRODUCT_SCHEMA,
    "lookup": LOOKUP_SCHEMA,
}
RUN_RECORD_SCHEMA = schema(
    stage=TEXT,
    rows_read=LONG,
    rows_written=LONG,
    rows_rejected=LONG,
    finished_at=TIMESTAMP,
)


class UnfinishedStageError(RuntimeError):
    """Raised when a stage starts before its upstream stage has finished."""


@dataclass(frozen=True)
class _StageResult:
    """A stage's input, and the output rows and errors to write."""

    read: DataFrame
    rows: DataFrame
    errors: list[DataFrame]


class PipelineRun:
    """A pipeline run in which each stage writes ``rows``, ``errors`` and ``run_record`` to a folder named after it.

    The run record is written last and acts as the stage's completion marker. Partial output from an
    unfinished stage is never read, and is overwritten when the stage is rerun.
    """

    def __init__(self, tables: Tables, output: str, site: str = LOOKUP_SITE) -> None:
        self._spark = tables.spark
        self._tables = tables
        self._output = output
        self._site = site

    def record(self, stage: str) -> SnapshotStore:
        """Return the store for the stage's run record."""
        return SnapshotStore(
            self._spark, f"{self._output}/{stage}/run_record", RUN_RECORD_SCHEMA
        )

    def rows(self, stage: str) -> DataFrame:
        """Read a finished stage's output and validate that it has the required columns."""
        if not self.record(stage).exists():
            raise UnfinishedStageError(
                f"the stage {stage} has not finished in {self._output}"
            )
        df = self._spark.read.parquet(f"{self._output}/{stage}/rows")
        require_columns(
            df.columns, STAGE_SCHEMAS[stage].names, f"the output of the stage {stage}"
        )
        return df

    def finish(self, stage: str) -> None:
        """Run a stage unless it has already finished."""
        if self.record(stage).exists():
            return
        run_stage = {
            "discovery": self._discover,
            "details": self._scrape,
            "lookup": self._look_up,
        }[stage]
        result = run_stage()
        folder = f"{self._output}/{stage}"
        counts = {
            "rows_read": result.read.count(),
            "rows_written": write_table(result.rows, f"{folder}/rows").count(),
            "rows_rejected": write_errors(f"{folder}/errors", *result.errors).count(),
        }
        run_record = self._spark.range(1, numPartitions=1).select(
            lit(stage).alias("stage"),
            *(lit(count).cast(LONG).alias(name) for name, count in counts.items()),
            current_timestamp().alias("finished_at"),
        )
        self.record(stage).publish(run_record)

    def _discover(self) -> _StageResult:
        self._tables.check_columns("shop_pages")
        log = self._tables.shop_log()
        discovery = Discovery(log)
        return _StageResult(log.rows, discovery.products(), discovery.errors())

    def _scrape(self) -> _StageResult:
        catalogue = self.rows("discovery")
        self._tables.check_columns("shop_pages")
        records, errors = scrape_details(
            get_first_per_key(catalogue, ["url"], *LISTING_COLUMNS),
            self._tables.shop_log(),
        )
        return _StageResult(catalogue, records, [errors])

    def _look_up(self) -> _StageResult:
        products = self.rows("details")
        self._tables.check_columns("rival_sites", "rival_pages")
        site = self._tables.sites().named(self._site)
        prices, errors = look_up_prices(
            get_distinct_product_numbers(products), self._tables.rival_log(), site
        )
        return _StageResult(products, prices.dropna(subset=["new_price"]), [errors])


def catalogue_to_competitor_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    stage: str | None = None,
    site: str = LOOKUP_SITE,
) -> DataFrame:
    """Discover the catalogue, extract product details and look up each product number on a competitor site.

    Returns the products with the competitor's price. Restarting with the same ``output`` skips
    finished stages. If ``stage`` is set (discovery, details or lookup), runs only that stage and
    returns its output.
    """
    if stage not in (None, *STAGE_SCHEMAS):
        raise ValueError(
            f"unknown stage {stage!r}; the stages are {', '.join(STAGE_SCHEMAS)}"
        )
    run = PipelineRun(Tables(spark, inputs), resolve_output_folder(spark, output), site)
    for stage_name in [stage] if stage else STAGE_SCHEMAS:
        run.finish(stage_name)
    if stage:
        return run.rows(stage)
    prices = run.rows("lookup").select("product_number", "new_price")
    return skew_join(run.rows("details"), prices, ["product_number"], "left")
