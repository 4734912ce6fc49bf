"""Streaming jobs that maintain dashboard metrics by report date (event time)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.cleaning import get_valid_reports
from casemart.operators.merging import sum_by_key
from casemart.operators.running_totals import clean_cumulative_feed, get_latest_records
from casemart.operators.star import totals
from casemart.plans.reports.charts import rank_countries, rank_by_fatality_rate
from casemart.plans.reports.dashboards import union_charts
from casemart.schemas import (
    COUNT_COLUMNS,
    CUMULATIVE_FEED,
    LOCATION_BUCKET,
    LOCATION_COLUMNS,
    TOTAL_TYPES,
    Table,
)
from casemart.scratch import materialize
from casemart.sources.store import Transaction
from casemart.streaming.sink import SMALL_STATE_CONF, Sink

WINDOW_DAYS = 7

DAILY_CURVE = Table(
    "daily_curve",
    {"full_date": "date", "report_rows": "bigint", "total_confirmed": "double"},
)
COUNTRY_RANKINGS = Table(
    "country_rankings",
    {
        "ranking": "string",
        "position": "int",
        "country_region": "string",
        "value": "double",
    },
)
SLIDING_WEEKS = Table(
    "sliding_weeks",
    {
        "country_region": "string",
        "window_end": "date",
        "report_rows": "bigint",
        **TOTAL_TYPES,
    },
    partition="year(window_end)",
)
LATEST_TOTALS = Table("latest_totals", CUMULATIVE_FEED.types, partition=LOCATION_BUCKET)


def start_daily_curve(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain global daily report counts and confirmed cases. The state is one row per day."""

    def write_batch(txn: Transaction, daily_df: DataFrame) -> None:
        txn.overwrite(DAILY_CURVE, daily_df)

    totals_df = totals(get_valid_reports(feed), "full_date", counted_as="report_rows")
    curve_df = totals_df.select(*DAILY_CURVE.columns)
    return sink.start(
        DAILY_CURVE.name, curve_df, write_batch, "complete", SMALL_STATE_CONF
    )


def start_country_rankings(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the top ten countries by each count and fatality rate, overwriting every batch."""

    def write_batch(txn: Transaction, country_totals_df: DataFrame) -> None:
        countries_df = materialize(country_totals_df)
        rankings = {
            metric: rank_countries(countries_df, f"total_{metric}")
            for metric in COUNT_COLUMNS
        }
        rankings_df = union_charts(
            {**rankings, "fatality_rate": rank_by_fatality_rate(countries_df)},
            "ranking",
        )
        txn.overwrite(
            COUNTRY_RANKINGS, rankings_df.withColumnRenamed("label", "country_region")
        )

    totals_df = totals(get_valid_reports(feed), "country_region")
    return sink.start(
        COUNTRY_RANKINGS.name, totals_df, write_batch, "complete", SMALL_STATE_CONF
    )


def start_sliding_weeks(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain per-country totals over a seven-day window that slides by one day."""

    # Pre-aggregate by day before exploding: a streaming window() would copy every row seven times.
    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = materialize(
            totals(batch_df, "country_region", "full_date", counted_as="report_rows")
        )
        window_ends = F.array(
            *[F.date_add("full_date", offset) for offset in range(WINDOW_DAYS)]
        )
        increments_df = daily_df.withColumn("window_end", F.explode(window_ends)).drop(
            "full_date"
        )
        txn.merge(
            SLIDING_WEEKS, increments_df, sum_by_key(["country_region", "window_end"])
        )

    reports_df = get_valid_reports(feed).select(
        "country_region", "full_date", *COUNT_COLUMNS
    )
    return sink.start(SLIDING_WEEKS.name, reports_df, merge_batch)


def start_latest_totals(cumulative_feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each location's latest cumulative totals, ignoring late records for earlier dates."""

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_records(
            existing_df.unionByName(incoming_df), LOCATION_COLUMNS
        )

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(
            LATEST_TOTALS,
            materialize(get_latest_records(batch_df, LOCATION_COLUMNS)),
            merge_latest,
        )

    return sink.start(
        LATEST_TOTALS.name, clean_cumulative_feed(cumulative_feed), upsert
    )


def read_latest_totals(spark: SparkSession, sink: Sink) -> DataFrame:
    """Return the report date, row ID and counts of the latest record for each location."""
    return sink.read(spark, LATEST_TOTALS).select(
        *LOCATION_COLUMNS, "report_date", "row_id", *COUNT_COLUMNS
    )
