"""Fetch log maintenance: a deduplicated archive partitioned by day, archive retention and URL deduplication."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricelens.functions.times import utc_day
from pricelens.functions.urls import canonical
from pricelens.operators.fingerprints import fingerprint
from pricelens.operators.joins import find_hot_keys, is_hot_key
from pricelens.schemas import FETCH_ORDER
from pricelens.sources.fetch_log import is_successful_fetch
from pricelens.sources.files import FileSystemPath
from pricelens.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from pricelens.sources.sinks import write_table
from pricelens.sources.stores import SnapshotStore
from pricelens.sources.tables import Inputs, Tables

PARTITION_COLUMNS = ["site", "fetch_day"]
ROWS_PER_FILE = 10_000
# Per-partition row counts are broadcast, so a load that would write more partitions than this is rejected.
MAX_PARTITIONS = 1_000_000


def archive_fetches(fetches: DataFrame, path: str) -> DataFrame:
    """Append the fetches that are not yet archived and return the full archive.

    The archive is append-only. New rows are detected by reading only the ids of the days being loaded,
    and a partial load is completed by rerunning it with the same rows. Pages are shuffled once, directly
    to the task that writes their file, where they are deduplicated against each other and the archived ids.
    """
    spark = fetches.sparkSession
    dated_fetches = fetches.withColumn("fetch_day", utc_day("fetched_at"))
    reader = spark.read.schema(dated_fetches.schema)
    partition_sizes = _compute_partition_sizes(dated_fetches)

    if hot_keys := find_hot_keys(fetches, ["fetch_id"]):
        # All duplicates of a fetch would go to one task, so deduplicate hot keys map-side to avoid skew.
        is_hot = is_hot_key(["fetch_id"], hot_keys)
        dated_fetches = dated_fetches.where(~is_hot).unionByName(
            dated_fetches.where(is_hot).dropDuplicates(["fetch_id"])
        )
    rows = dated_fetches.withColumn("is_new", lit(True))
    if FileSystemPath(spark, path).exists():
        days = [
            day
            for (day,) in partition_sizes.select("folder.fetch_day")
            .distinct()
            .collect()
        ]
        archived = reader.parquet(path).where(col("fetch_day").isin(days))
        rows = rows.unionByName(
            archived.select(*PARTITION_COLUMNS, "fetch_id", lit(False).alias("is_new")),
            True,
        )

    agg_exprs = [
        first(name).alias(name)
        for name in dated_fetches.columns
        if name not in (*PARTITION_COLUMNS, "fetch_id")
    ]
    new_fetches = (
        _group_by_file_and_fetch(rows, partition_sizes)
        .agg(bool_and("is_new").alias("is_new"), *agg_exprs)
        .where("is_new")
    )
    new_fetches.select(dated_fetches.columns).write.partitionBy(
        *PARTITION_COLUMNS
    ).mode("append").parquet(path)
    return reader.parquet(path)


def apply_retention_policy(archived: DataFrame, days: int) -> DataFrame:
    """Return the fetches to retain, with ``fetch_day`` and the first applicable retention reason in ``kept_as``.

    A fetch is ``current`` if it is its URL's latest successful one, ``latest`` if it is its URL's latest of any status,
    and ``recent`` if it falls within the last ``days`` days of the archive. The first two are computed from ids and
    timestamps alone, then merged with the pages in the single shuffle that sends each page to its writer task.
    """
    if days < 0:
        raise ValueError("the number of days cannot be negative")
    dated_fetches = archived.withColumn("fetch_day", utc_day("fetched_at"))
    partition_sizes = _compute_partition_sizes(dated_fetches)
    last_day = lit(partition_sizes.agg(F.max("folder.fetch_day")).first()[0]).cast(
        "date"
    )
    pages = dated_fetches.withColumn(
        "kept_as", when(datediff(last_day, "fetch_day") < days, "recent")
    )

    fetch_key = struct(*FETCH_ORDER, *PARTITION_COLUMNS)
    pinned_fetches = (
        dated_fetches.groupBy("url")
        .agg(
            F.max(when(is_successful_fetch(), fetch_key)).alias("current"),
            F.max(fetch_key).alias("latest"),
        )
        .unpivot([], ["current", "latest"], "kept_as", "fetch")
        .where(isnotnull("fetch"))
        .select("fetch.*", "kept_as")
    )
    agg_exprs = [
        first(name, True).alias(name)
        for name in dated_fetches.columns
        if name not in (*PARTITION_COLUMNS, "fetch_id")
    ]
    # The precedence of the retention reasons matches their alphabetical order.
    retention_reason = F.min("kept_as").alias("kept_as")
    classified_fetches = _group_by_file_and_fetch(
        pages.unionByName(pinned_fetches, True), partition_sizes
    ).agg(retention_reason, *agg_exprs)
    return classified_fetches.where(isnotnull("kept_as")).select(pages.columns)


def _compute_partition_sizes(dated_fetches: DataFrame) -> DataFrame:
    partition_sizes = materialize(
        dated_fetches.groupBy(struct(*PARTITION_COLUMNS).alias("folder")).count()
    )
    if partition_sizes.count() > MAX_PARTITIONS:
        raise ValueError(
            f"the log has more than {MAX_PARTITIONS} pairs of site and day"
        )
    return partition_sizes


def _group_by_file_and_fetch(
    rows: DataFrame, partition_sizes: DataFrame
) -> GroupedData:
    """Hash each partition's rows into files of about ``ROWS_PER_FILE`` rows, then group by fetch within each file."""
    return (
        rows.join(
            broadcast(partition_sizes), struct(*PARTITION_COLUMNS) == col("folder")
        )
        .withColumn(
            "file_no", pmod(xxhash64("fetch_id"), ceil(col("count") / ROWS_PER_FILE))
        )
        .repartition(*PARTITION_COLUMNS, "file_no")
        .groupBy(*PARTITION_COLUMNS, "file_no", "fetch_id")
    )


def page_archive_load(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load the competitor log into ``archive``, partitioned by site and day, and return the archive's manifest."""
    archive = archive_fetches(
        Tables(spark, inputs).read("rival_pages"),
        f"{resolve_output_folder(spark, output)}/archive",
    )
    return archive.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_fetches"),
        count_if(is_successful_fetch()).alias("n_good"),
        count_distinct("url").alias("n_urls"),
        coalesce(F.sum(octet_length("html")), lit(0)).alias("html_bytes"),
    )


def page_archive_retention(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    archive: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Prune the competitor archive to the last ``days`` days, plus each URL's current page and latest fetch.

    Retained rows are published as a new snapshot of ``retained_archive``, partitioned by site and day, which any job
    can read as ``rival_pages``. Publishing is skipped if nothing changed. The input ``archive``, which may be that
    store, is only read. ``superseded_files`` lists its files and those of older snapshots for their owner to delete.
    If no archive is given, the competitor log is first archived in a scratch folder.
    """
    output = resolve_output_folder(spark, output)
    input_paths = [archive] if archive else []
    if archive is None:
        archive = f"{create_scratch_folder(spark)}/archive"
        archive_fetches(Tables(spark, inputs).read("rival_pages"), archive)
    retained = apply_retention_policy(
        Tables(spark, {"rival_pages": archive}).read("rival_pages"), days
    )
    store = SnapshotStore(spark, f"{output}/retained_archive", retained.schema)
    fingerprints = (
        fingerprint([df.select("fetch_id", "kept_as")])
        for df in (retained, store.read())
    )
    if not store.exists() or len(set(fingerprints)) > 1:
        store.publish_with(retained.write.partitionBy(*PARTITION_COLUMNS))

    def list_files(*paths: str) -> DataFrame:
        return spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        ).select("path", "length")

    write_table(
        list_files(store.path, *input_paths).subtract(
            list_files(store.committed_path())
        ),
        f"{output}/superseded_files",
    )
    html_bytes = octet_length("html").cast("long").alias("html_bytes")
    return store.read().select(
        "fetch_id", "site", "url", "fetched_at", "status", html_bytes, "kept_as"
    )


def page_url_dedup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate the shop's log by canonical URL, keeping the first fetch of each page."""
    fetches = Tables(spark, inputs).read("shop_pages")
    url_variants = fetches.groupBy("url").agg(
        F.min("fetch_id").alias("first"), count_distinct("fetch_id").alias("n")
    )
    return url_variants.groupBy(canonical("url").alias("canonical_url")).agg(
        F.min("first").alias("fetch_id"),
        min_by("url", "first").alias("url"),
        F.sum("n").alias("n_fetches"),
        count("*").alias("n_spellings"),
    )
