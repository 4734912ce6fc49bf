"""Streaming jobs that load incoming reports into the warehouse or a deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.cleaning import get_valid_reports
from casemart.operators.dimensions import LOCATIONS, select_load_columns, with_is_new
from casemart.operators.star import Star
from casemart.plans.loading.loader import load_reports
from casemart.schemas import (
    COUNT_TYPES,
    LOCATION_COLUMNS,
    LOCATION_TYPES,
    REPORT_COLUMNS,
    STAR_TABLES,
    TOTAL_COLUMNS,
    Table,
)
from casemart.sources.store import Transaction
from casemart.streaming.sink import BATCHES_PER_COMPACTION, LARGE_STATE_CONF, Sink

DISTINCT_REPORTS = Table(
    "distinct_reports",
    {"full_date": "date", **LOCATION_TYPES, **COUNT_TYPES},
    partition="year(full_date)",
)


def start_star_load(feed: DataFrame, warehouse: Sink) -> StreamingQuery:
    """Clean incoming rows and load each batch into all three tables atomically and exactly once."""

    def load_batch(txn: Transaction, reports: DataFrame) -> None:
        load_reports(txn, reports)
        for table in STAR_TABLES:
            txn.compact(table, BATCHES_PER_COMPACTION)

    return warehouse.start(
        "star_load", select_load_columns(get_valid_reports(feed)), load_batch
    )


def summarize_load(before: Star, after: Star) -> DataFrame:
    """Return each location's date range and totals, and whether it was added since ``before``."""
    return (
        with_is_new(LOCATIONS, before.locations, after.locations)
        .join(after.location_spans(), "location_id", "left")
        .select(
            *LOCATION_COLUMNS,
            "location_id",
            "is_new",
            "fact_rows",
            "first_date",
            "last_date",
            *TOTAL_COLUMNS
        )
        .fillna(0)
    )


def start_deduplication(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Append the first occurrence of each cleaned report, dropping duplicates however late."""
    # dropDuplicates would shuffle every duplicate of a report to one task, whereas an aggregation
    # combines them map-side. In a stream, current_timestamp is the batch timestamp, even on replay,
    # so a report is new exactly when its first-seen and last-seen timestamps are equal.
    flagged_reports = (
        get_valid_reports(feed)
        .withColumn("seen", F.current_timestamp())
        .groupBy(*REPORT_COLUMNS)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )

    def append_new_reports(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(DISTINCT_REPORTS, batch_df.where("is_new"))
        txn.compact(DISTINCT_REPORTS, BATCHES_PER_COMPACTION)

    return sink.start(
        DISTINCT_REPORTS.name,
        flagged_reports,
        append_new_reports,
        "update",
        LARGE_STATE_CONF,
    )
