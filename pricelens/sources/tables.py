"""Read job input tables with their declared schemas."""

import logging
from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricelens import profiles, schemas
from pricelens.operators.counting import with_row_numbers
from pricelens.operators.errors import ERROR
from pricelens.schemas import require_columns
from pricelens.sources.csv_tables import (
    UNREADABLE_CELL_PREFIX,
    SourceTable,
    is_csv,
    is_pricelens_csv,
    read_csv,
)
from pricelens.sources.fetch_log import FetchLog
from pricelens.sources.files import FileSystemPath
from pricelens.sources.page_fields import PageFieldStore, StoredLog
from pricelens.sources.scratch import materialize
from pricelens.sources.sites import Sites
from pricelens.sources.stores import (
    AppendStore,
    SnapshotStore,
    UpsertStore,
    empty_table,
)

Inputs = (
    str
    | PathLike
    | Mapping[str, str | PathLike | DataFrame | profiles.Profile | FetchLog]
)

# Input key for the default directory, used for any table that the mapping does not list.
FOLDER = "folder"
PAGE_FIELDS_INPUT = "page_fields"
PROFILE_INPUTS = ("shop_profile", "rival_profile")
ENCODING_INPUTS = tuple(f"{name}.encoding" for name in schemas.TABLE_SCHEMAS)
_PARSED_SUFFIX = ".parsed"

# Other crawlers export this table in Latin-1 with their own headers.
_EXPORTED_TABLE = "catalogue_rows"
# Upsert keys of the tables maintained by streaming jobs. Only the initial rows have a line number.
UPSERT_KEYS = {"product_rows": ["url", "line_no"]}


class Tables:
    """Resolves and reads a job's inputs.

    ``inputs`` is a directory that holds each table as ``<name>.parquet``, or a mapping from table names
    to DataFrames or paths, with a default directory under ``"folder"``. A path that ends in
    ``.csv`` is read as CSV, any other as Parquet or as a store maintained by another job.
    ``"shop_profile"`` and ``"rival_profile"`` override the built-in profiles with a profile or the path
    to its JSON file. ``"<table>.encoding"`` is ``utf-8`` or ``latin-1``; CSV files default to UTF-8,
    except for a catalogue that this library did not write. ``"page_fields"`` points to the table
    maintained by ``page_field_store``; if set, fields are read from it instead of parsed from the pages.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs) -> None:
        self.spark = spark
        self._inputs = dict(inputs) if isinstance(inputs, Mapping) else {FOLDER: inputs}
        self._csv_rows: dict[str, DataFrame] = {}

    def source(self, name: str) -> str | DataFrame | None:
        """Return the DataFrame or path configured for a table, if any."""
        source = self._inputs.get(name)
        if source is None and FOLDER in self._inputs:
            return f"{self._inputs[FOLDER]}/{name}.parquet"
        return str(source) if isinstance(source, PathLike) else source

    def encoding(self, name: str, default: str = "utf-8") -> str:
        """Return the encoding configured for a table's CSV files, or ``default``."""
        return self._inputs.get(f"{name}.encoding", default)

    def _exists(self, name: str) -> bool:
        source = self.source(name)
        return (
            FileSystemPath(self.spark, source).matches_any()
            if isinstance(source, str)
            else source is not None
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns.

        Malformed CSV records raise ``ValueError``. CSV values that cannot be cast become null and log a warning.
        """
        source = self.source(name)
        columns = schemas.TABLE_SCHEMAS[name].names
        if not (isinstance(source, str) and is_csv(source)):
            return self.sheet(name).rows.select(columns)
        if name not in self._csv_rows:
            source_table = self.sheet(name)
            for reason, count, key in (
                source_table.errors.groupBy("reason")
                .agg(F.count("*"), F.min("key"))
                .collect()
            ):
                message = f"{source}: {reason} in {count} records, such as record {key}"
                if not reason.startswith(UNREADABLE_CELL_PREFIX):
                    raise ValueError(message)
                logging.getLogger(__name__).warning(message)
            self._csv_rows[name] = source_table.rows.select(columns)
        return self._csv_rows[name]

    def sheet(self, name: str, required: Sequence[str] | None = None) -> SourceTable:
        """Read a table including any extra columns. A CSV file must have ``required``, by default all text columns."""
        source = self.source(name)
        schema = schemas.TABLE_SCHEMAS[name]
        if not self._exists(name):
            raise ValueError(
                f"{name} is not at {source}"
                if source
                else f"no input is given for {name}"
            )
        declared_columns = [(column, column) for column in schema.names]
        empty_errors_df = empty_table(self.spark, ERROR)
        if isinstance(source, DataFrame):
            require_columns(source.columns, schema.names, name)
            extra_columns = [
                column
                for column in source.columns
                if column.lower() not in schema.names
            ]
            extra_aliases = {
                column: f"_other{index}" for index, column in enumerate(extra_columns)
            }
            typed_columns = (
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
            df = source.withColumnsRenamed(extra_aliases).select(
                *typed_columns, *extra_aliases.values()
            )
            return SourceTable(
                df, [*declared_columns, *extra_aliases.items()], empty_errors_df
            )
        if is_csv(source):
            is_export = name == _EXPORTED_TABLE
            default_encoding = (
                "latin-1"
                if is_export and not is_pricelens_csv(self.spark, source)
                else "utf-8"
            )
            required = required or [
                field.name for field in schema if field.dataType == schemas.TEXT
            ]
            return read_csv(
                self.spark,
                source,
                schema,
                self.encoding(name, default_encoding),
                required,
                imposed=is_export,
            )
        store = self.store(name)
        df = (
            store.read()
            if store
            else self.spark.read.schema(schema).parquet(source).select(schema.names)
        )
        return SourceTable(
            (
                _fill_missing_line_numbers(df, "url")
                if isinstance(store, UpsertStore)
                else df
            ),
            declared_columns,
            empty_errors_df,
        )

    def store(self, name: str) -> AppendStore | SnapshotStore | UpsertStore | None:
        """Return the store at a table's path, if there is one, so that only committed data is read."""
        store_args = self.spark, self.source(name), schemas.TABLE_SCHEMAS[name]
        candidates = (
            SnapshotStore(*store_args),
            AppendStore(*store_args),
            UpsertStore(*store_args, UPSERT_KEYS.get(name, [])),
        )
        store = next((store for store in candidates if store.is_begun()), None)
        if isinstance(store, UpsertStore) and not store.keys:
            raise ValueError(
                f"{store.path} is a table that a stream updates, which cannot stand for {name}"
            )
        return store

    def check_columns(self, *names: str) -> None:
        """Raise if a table's Parquet files lack a declared column, which would otherwise be read as null."""
        for name in names:
            source = self.source(name)
            if isinstance(source, str) and not is_csv(source) and self._exists(name):
                store = self.store(name)
                if path := store.committed_path() if store else source:
                    require_columns(
                        self.spark.read.parquet(path).columns,
                        schemas.TABLE_SCHEMAS[name].names,
                        name,
                    )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the results of previous runs, or return an empty DataFrame if the table is missing."""
        return (
            self.read(name)
            if self._exists(name)
            else empty_table(self.spark, schemas.TABLE_SCHEMAS[name])
        )

    def continued_in(self, name: str, path: str) -> AppendStore:
        """Open the append store for a job's incremental results, seeding a new store from the named table."""
        store = AppendStore(self.spark, path, schemas.TABLE_SCHEMAS[name])
        if not store.exists():
            store.append(self.read_or_empty(name))
        return store

    def sites(self) -> Sites:
        """Load the competitor site registry."""
        return Sites.from_table(self.read("rival_sites"))

    def profile(self, log_name: str) -> profiles.Profile:
        """Return the extraction profile for ``shop_pages`` or ``rival_pages``."""
        key, default_profile = {
            "shop_pages": ("shop_profile", profiles.SHOP_PROFILE),
            "rival_pages": ("rival_profile", profiles.RIVAL_PROFILE),
        }[log_name]
        profile_or_path = self._inputs.get(key, default_profile)
        if isinstance(profile_or_path, Mapping):
            return profile_or_path
        return profiles.parse_profile(
            FileSystemPath(self.spark, str(profile_or_path)).read_text()
        )

    def shop_log(self) -> FetchLog:
        """Return the fetch log for the shop's own storefronts."""
        return self._log("shop_pages")

    def rival_log(self) -> FetchLog:
        """Return the competitor fetch log."""
        return self._log("rival_pages")

    def with_parsed_log(self, name: str, *fields: str) -> Inputs:
        """Return these inputs with a log's fields materialized, so that multiple jobs share one extraction pass."""
        log = self._log(name)
        if not isinstance(log, StoredLog):
            log = StoredLog(
                materialize(log.fetches(*fields)),
                {field: log.profile[field] for field in fields},
            )
        return self._inputs | {name + _PARSED_SUFFIX: log}

    def _log(self, name: str) -> FetchLog:
        if name + _PARSED_SUFFIX in self._inputs:
            return self._inputs[name + _PARSED_SUFFIX]
        if PAGE_FIELDS_INPUT in self._inputs:
            return PageFieldStore(
                self.spark,
                str(self._inputs[PAGE_FIELDS_INPUT]),
                name,
                self.profile(name),
            ).log()
        return self.raw_log(name)

    def raw_log(self, name: str) -> FetchLog:
        """Read ``shop_pages`` or ``rival_pages`` with raw page content, even if extracted fields are stored."""
        profile, df = self.profile(name), self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        has_few_partitions = (
            isinstance(self.source(name), str)
            and df.rdd.getNumPartitions() <= cores // 2
        )
        return FetchLog(df, profile, cores if has_few_partitions else None)


def _fill_missing_line_numbers(df: DataFrame, order_by: str) -> DataFrame:
    """Fill null ``line_no`` values with numbers above the current maximum, ordered by ``order_by``."""
    df, line_no = materialize(df), col("line_no")
    max_line_no = df.agg(F.max(line_no)).first()[0] or 0
    numbered_df = with_row_numbers(
        df.where(line_no.isNull()).drop("line_no"), order_by, "line_no"
    )
    return df.where(line_no.isNotNull()).unionByName(
        numbered_df.withColumn("line_no", line_no + max_line_no)
    )
