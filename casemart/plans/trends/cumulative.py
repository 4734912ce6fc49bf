"""Jobs for feeds of cumulative totals, which unlike daily counts cannot be summed across dates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_day, week_end
from casemart.functions.measures import sum_columns, sum_or_zero
from casemart.operators.cleaning import CleaningRules
from casemart.operators.running_totals import (
    RECENCY_COLUMNS,
    clean_cumulative_feed,
    get_latest_records,
)
from casemart.plans.loading.batches import apply_batches, get_pending_batches
from casemart.plans.loading.restatement import restate
from casemart.schemas import (
    COUNT_COLUMNS,
    CUMULATIVE_FEED,
    LOCATION_COLUMNS,
    TOTAL_COLUMNS,
    Table,
)
from casemart.scratch import materialize, new_folder
from casemart.sources.store import Transaction, Snapshot
from casemart.sources.tables import Source, read_table
from casemart.sources.warehouse import open_star

_LOCATION_DAY_KEYS = (*LOCATION_COLUMNS, "report_date")

CURRENT_REPORTS = Table(
    "current_reports",
    {**CUMULATIVE_FEED.types, "versions": "bigint"},
    partition="trunc(report_date, 'month')",
)


def merge_issues(change: Transaction, issues: DataFrame) -> None:
    """Upsert records into the current reports. An older record never overwrites a newer one."""

    def merge_latest(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_records(
            stored_df.unionByName(incoming_df),
            _LOCATION_DAY_KEYS,
            *sum_columns("versions"),
        )

    change.merge(CURRENT_REPORTS, issues.withColumn("versions", F.lit(1)), merge_latest)


def upsert_cumulative_reports(
    spark: SparkSession,
    feed: Source,
    store: str | None = None,
    feed_name: str = CUMULATIVE_FEED.name,
) -> DataFrame:
    """Upsert a feed into ``store`` in monthly batches, keeping the latest row per location and day.

    ``versions`` counts the records received for each key. Rows already applied under ``feed_name``
    are skipped, so the job can be rerun incrementally as the feed grows.
    """
    store = store or new_folder(spark, "current-reports")
    apply_batches(
        get_pending_batches(_read_cumulative_reports(spark, feed), feed_name, store),
        store,
        merge_issues,
    )
    current_df = Snapshot(spark, store).read(CURRENT_REPORTS)
    return current_df.select(*_LOCATION_DAY_KEYS, "row_id", *COUNT_COLUMNS, "versions")


def cumulative_to_daily(spark: SparkSession, feed: Source) -> DataFrame:
    """Compute daily deltas per location by subtracting the previous non-null cumulative total.

    A decrease gives a negative delta and a null total gives null. Missing dates are not filled in.
    """
    location_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("report_date")
    preceding_window = location_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_delta(name: str) -> Column:
        previous_total = F.last(name, ignorenulls=True).over(preceding_window)
        return (F.col(name) - F.zeroifnull(previous_total)).alias(f"new_{name}")

    days_since_previous = F.datediff(
        "report_date", F.lag("report_date").over(location_window)
    )
    latest_df = get_latest_records(
        _read_cumulative_reports(spark, feed), _LOCATION_DAY_KEYS
    )
    return latest_df.select(
        *_LOCATION_DAY_KEYS,
        *map(compute_delta, COUNT_COLUMNS),
        days_since_previous.alias("days_since_previous"),
    )


def load_cumulative_feed(
    spark: SparkSession, feed: Source, warehouse: str | None = None
) -> DataFrame:
    """Load a cumulative feed's full history as daily counts and return totals per location.

    Loading deltas avoids double counting, so each location sums to its last known totals. Dates
    are restated, so the job can be rerun whenever the feed grows or is revised.
    """
    warehouse = warehouse or new_folder(spark, "warehouse")
    column_mapping = {
        "report_date": "observation_date",
        **{f"new_{name}": name for name in COUNT_COLUMNS},
    }
    daily_df = materialize(
        cumulative_to_daily(spark, feed).withColumnsRenamed(column_mapping)
    )
    restate(spark, daily_df, warehouse, CleaningRules(missing_markers=()))
    return (
        open_star(spark, warehouse)
        .location_totals()
        .select(*LOCATION_COLUMNS, "fact_rows", *TOTAL_COLUMNS)
    )


def cumulative_totals_as_of(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each country's point-in-time totals as of every Sunday, ignoring later revisions.

    When a location has no new value, each measure is forward-filled independently.
    """
    reports_df = _read_cumulative_reports(spark, feed).withColumn(
        "as_of", week_end(calendar_day("received_at"))
    )
    last_sunday = reports_df.agg(F.max("as_of")).scalar()

    def get_latest_non_null(name: str) -> Column:
        versioned_value = F.struct(*RECENCY_COLUMNS, F.col(name).alias("value"))
        return F.max(F.when(F.isnotnull(name), versioned_value)).alias(name)

    weekly_updates_df = reports_df.groupBy(*LOCATION_COLUMNS, "as_of").agg(
        *map(get_latest_non_null, COUNT_COLUMNS)
    )
    location_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("as_of")
    as_of_df = weekly_updates_df.select(
        "country_region",
        "as_of",
        F.lead("as_of").over(location_window).alias("next_news"),
        *[
            F.max(name).over(location_window)["value"].alias(name)
            for name in COUNT_COLUMNS
        ],
    )
    days_to_fill = F.datediff(
        F.coalesce(F.date_sub("next_news", 7), last_sunday), "as_of"
    )
    return (
        as_of_df.withColumn("days_standing", days_to_fill)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), "days_standing", F.lit(7)))
        )
        .groupBy(F.date_add("as_of", "offset").alias("as_of"), "country_region")
        .agg(
            F.count("*").alias("locations"),
            *[sum_or_zero(name).alias(f"total_{name}") for name in COUNT_COLUMNS],
        )
    )


def _read_cumulative_reports(spark: SparkSession, feed: Source) -> DataFrame:
    return clean_cumulative_feed(read_table(spark, feed, CUMULATIVE_FEED))
