"""Page fields extracted once per fetch and persisted, so that downstream jobs do not need to read HTML."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    percentile_approx,
    size,
    struct,
)
from pyspark.sql.types import BooleanType, StructType

from pricelens.operators.joins import skew_join
from pricelens.profiles import LOGIN_NOTICE, Profile, profile_digest
from pricelens.schemas import FETCH_ORDER, TABLE_SCHEMAS, schema
from pricelens.sources import fetch_log
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.page_index import PageIndex
from pricelens.sources.scratch import materialize
from pricelens.sources.stores import COMPLETE_SUFFIX, VersionedStore


@dataclass(frozen=True)
class StoredLog(FetchLog):
    """A deduplicated fetch log whose ``rows`` have the extracted fields in place of ``html``.

    Attributes:
        latest: a few candidate rows per URL, including its current page. They are bucketed by URL, so current pages
            can be queried and then joined on URL without a shuffle. None after any filter that may keep only some
            of a URL's fetches.
    """

    latest: DataFrame | None = None

    def with_rows(self, rows: DataFrame) -> "StoredLog":
        return replace(self, rows=rows, latest=None)

    def for_url_states(self) -> "StoredLog":
        return self if self.latest is None else self.with_rows(self.latest)

    def with_urls(self, condition: Column) -> "StoredLog":
        return replace(
            self.where(condition),
            latest=None if self.latest is None else self.latest.where(condition),
        )

    def focused_on(self, work_list: DataFrame, key: str = "url") -> "StoredLog":
        return self

    def fetches(self, *fields: str, keep_page: bool = False) -> DataFrame:
        if keep_page:
            raise ValueError(
                "this job needs the pages themselves, not their stored fields"
            )
        metadata_cols = self.rows.drop(*self.profile, "login_failed").columns
        return self.rows.select(*metadata_cols, *self._places(fields), "login_failed")

    def current_pages(self, *fields: str) -> DataFrame:
        return FetchLog.current_pages(self.for_url_states(), *fields)

    def url_states(self, *fields: str) -> DataFrame:
        return FetchLog.url_states(self.for_url_states(), *fields)


class PageFieldStore(VersionedStore):
    """Extracted fields for one log and profile. Each profile has its own folder, so selector changes invalidate them.

    Each load holds the new ``fetches``, plus the best fetch per URL as ``latest``. Only ``latest`` is bucketed, so
    even a URL with a third of all fetches causes no bucket skew. Every ``compact_after`` loads, all earlier
    ``latest`` tables are compacted into the new one.
    """

    prefix = "load-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log_name: str,
        profile: Profile,
        compact_after: int = 16,
    ) -> None:
        self._profile = profile
        self._compact_after = compact_after
        self._fields = {
            name: selector.data_type
            for name, selector in profile.items()
            if name != LOGIN_NOTICE
        }
        added_fields = schema(
            **{"good": BooleanType(), **self._fields, "login_failed": BooleanType()}
        )
        row_schema = StructType(
            [
                *(field for field in TABLE_SCHEMAS[log_name] if field.name != "html"),
                *added_fields,
            ]
        )
        super().__init__(
            spark, f"{path}/{log_name}/profile-{profile_digest(profile)}", row_schema
        )

    def log(self) -> StoredLog:
        """Return a log of all loaded fetches."""
        if not self.exists():
            raise ValueError(
                f"no fields have been extracted under this profile: {self.path} has no load"
            )
        return StoredLog(self._fetches(), self._profile, latest=self._latest())

    def extend(self, log: FetchLog, n_loads: int, n_buckets: int) -> None:
        """Extract and store new fetches, split by id range into loads that are committed independently.

        New fetches are found by id alone, and only their files are read. ``n_buckets`` applies only to a new store.
        """
        if n_loads < 1 or n_buckets < 1:
            raise ValueError("there must be at least one load and one bucket")
        stored_ids = self._fetches().select("fetch_id")
        id_counts = materialize(
            log.rows.groupBy("fetch_id")
            .count()
            .join(stored_ids, "fetch_id", "left_anti")
        )
        new_ids = id_counts.select("fetch_id")
        duplicate_ids = id_counts.where("count > 1").select("fetch_id")
        quantiles = [load_no / n_loads for load_no in range(1, n_loads + 1)]
        if (
            bounds := new_ids.agg(percentile_approx("fetch_id", quantiles)).first()[0]
        ) is None:
            if not self.exists():
                self._add(self._fetches(), n_buckets)
            return
        bounds_below_id = F.filter(
            lit(bounds[:-1]).cast("array<bigint>"),
            lambda bound: bound < col("fetch_id"),
        )
        batch_plan = new_ids.withColumn("batch_no", size(bounds_below_id))
        index = PageIndex(log, batch_plan, "fetch_id")
        id_ranges = batch_plan.groupBy("batch_no").agg(
            F.min("fetch_id"), F.max("fetch_id")
        )
        for batch_no, min_id, max_id in sorted(id_ranges.collect()):
            in_range = col("fetch_id").between(min_id, max_id)
            batch_df = _filter_new_fetches(
                index.log_of(batch_no).rows.where(in_range),
                new_ids.where(in_range),
                stored_ids.where(in_range),
            )
            self._add(
                self._each_once(
                    replace(log, rows=batch_df), duplicate_ids.where(in_range)
                ),
                n_buckets,
            )

    def _each_once(self, log: FetchLog, duplicate_ids: DataFrame) -> DataFrame:
        """Extract the fields, deduplicated by ``fetch_id``. With few duplicate ids, only their rows are shuffled."""
        n_duplicate_ids = duplicate_ids.count()
        if n_duplicate_ids > fetch_log.MAX_BROADCAST_URLS:
            return log.fetches(*self._fields).dropDuplicates(["fetch_id"])
        if n_duplicate_ids:
            unique_df, duplicates_df = (
                log.rows.join(broadcast(duplicate_ids), "fetch_id", how)
                for how in ("anti", "semi")
            )
            log = log.with_rows(
                unique_df.union(duplicates_df.dropDuplicates(["fetch_id"]))
            )
        return log.fetches(*self._fields)

    def _add(self, fetches: DataFrame, n_buckets: int) -> None:
        staging_name = self._staging_name()
        n_buckets = self._n_buckets() or n_buckets
        fetches.select(self.schema.names).write.parquet(
            f"{self.path}/{staging_name}/fetches"
        )
        should_compact = len(self._since_complete()) >= self._compact_after
        candidates = self._read([f"{staging_name}/fetches"])
        latest_df = _select_best_fetch_per_url(
            candidates.union(self._latest()) if should_compact else candidates
        )
        writer = (
            latest_df.repartition(n_buckets, "url")
            .write.bucketBy(n_buckets, "url")
            .sortBy("url")
        )
        with _temporary_table_name(self.spark) as table:
            writer.saveAsTable(
                table, "parquet", path=f"{self.path}/{staging_name}/latest"
            )
        self._commit(
            staging_name, f"-buckets-{n_buckets}" + COMPLETE_SUFFIX * should_compact
        )

    def _fetches(self) -> DataFrame:
        return self._read([f"{name}/fetches" for name in self._changes()])

    def _latest(self) -> DataFrame:
        escaped_location = re.sub(
            r"['\\]", r"\\\g<0>", f"{self._glob(self._since_complete())}/latest"
        )
        with _temporary_table_name(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (url) INTO {self._n_buckets()} BUCKETS LOCATION '{escaped_location}'"
            )
            return self.spark.table(table)

    def _n_buckets(self) -> int | None:
        return next(
            (
                int(count)
                for count in re.findall("buckets-([0-9]+)", self.label() or "")
            ),
            None,
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. Data files and query plans remain valid after the drop.
    """
    table = f"pricelens_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _filter_new_fetches(
    df: DataFrame, new_ids: DataFrame, stored_ids: DataFrame
) -> DataFrame:
    """Keep rows with new ids. Pages are shuffled only if both the new and the stored ids are too many to broadcast."""
    for ids, how in ((stored_ids, "left_anti"), (new_ids, "left_semi")):
        if ids.count() <= fetch_log.MAX_BROADCAST_URLS:
            return df.join(broadcast(ids), "fetch_id", how)
    return skew_join(df, new_ids, ["fetch_id"], "left_semi")


def _select_best_fetch_per_url(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest good fetch, falling back to its latest fetch.

    ``login_failed`` is true if the login failed for any of the URL's fetches.
    """
    best_fetch = max_by(
        struct(*fetches.drop("url", "login_failed").columns),
        struct("good", *FETCH_ORDER),
    )
    per_url_df = fetches.groupBy("url").agg(
        best_fetch.alias("best"), F.max("login_failed").alias("login_failed")
    )
    return per_url_df.select("url", "best.*", "login_failed").select(fetches.columns)
