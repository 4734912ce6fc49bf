"""SCD Type 2 history of revised reports, for auditing published figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.operators.running_totals import clean_cumulative_feed, get_latest_records
from casemart.plans.loading.batches import apply_batches, get_pending_batches
from casemart.schemas import COUNT_COLUMNS, CUMULATIVE_FEED, LOCATION_COLUMNS, Table
from casemart.scratch import new_folder
from casemart.sources.store import Transaction, Snapshot
from casemart.sources.tables import Source, read_table

_LOCATION_DAY_KEYS = (*LOCATION_COLUMNS, "report_date")

# A record with unchanged counts is stored with a null version number. It becomes a version if a
# late-arriving record with different counts immediately precedes it in received_at order.
REVISIONS = Table(
    "revisions",
    {**CUMULATIVE_FEED.types, "version_no": "int", "valid_to": "timestamp_ntz"},
    partition="trunc(report_date, 'month')",
)


def revision_history(
    spark: SparkSession,
    feed: Source,
    store: str | None = None,
    feed_name: str = CUMULATIVE_FEED.name,
) -> DataFrame:
    """Merge a cumulative feed into the history table in monthly batches and return all versions.

    The first record for a location and day starts a version, as does each change in its counts.
    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current
    version. Records with the same ``received_at`` are deduplicated, keeping the highest ``row_id``.
    """
    store = store or new_folder(spark, "revisions")
    reports_df = clean_cumulative_feed(read_table(spark, feed, CUMULATIVE_FEED))
    apply_batches(get_pending_batches(reports_df, feed_name, store), store, add_issues)
    return read_versions(spark, store)


def add_issues(change: Transaction, issues: DataFrame) -> None:
    """Merge records into the history table. The merge is idempotent and order-independent."""
    change.merge(REVISIONS, issues, _merge_versions)


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Read all versions from the history table, excluding unchanged records."""
    versions_df = Snapshot(spark, store).read(REVISIONS).dropna(subset="version_no")
    valid_from = F.col("received_at").alias("valid_from")
    return versions_df.select(
        *_LOCATION_DAY_KEYS,
        "version_no",
        "row_id",
        *COUNT_COLUMNS,
        valid_from,
        "valid_to"
    )


def _merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(incoming, allowMissingColumns=True)
    ascending_window = Window.partitionBy(*_LOCATION_DAY_KEYS).orderBy("received_at")
    descending_window = Window.partitionBy(*_LOCATION_DAY_KEYS).orderBy(
        F.desc("received_at")
    )
    later_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    counts = F.struct(*COUNT_COLUMNS)
    is_new_version = F.col("opens")
    return (
        get_latest_records(combined_df, [*_LOCATION_DAY_KEYS, "received_at"])
        .withColumn("opens", ~counts.eqNullSafe(F.lag(counts).over(ascending_window)))
        .withColumn(
            "version_no",
            F.when(is_new_version, F.count_if(is_new_version).over(ascending_window)),
        )
        .withColumn(
            "valid_to",
            F.min(F.when(is_new_version, F.col("received_at"))).over(later_window),
        )
    )
