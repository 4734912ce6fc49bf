"""Streaming jobs that monitor locations for reporting gaps and case threshold breaches.

Both jobs partition their state by a hash bucket of the location, and a batch rewrites only the
buckets it has rows for.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.errors import SourceError
from casemart.functions.dates import calendar_day
from casemart.functions.measures import sum_columns
from casemart.operators.cleaning import get_valid_reports
from casemart.operators.sessions import merge_sessions
from casemart.plans.reports.charts import CASE_THRESHOLD, exceeds_case_threshold
from casemart.schemas import LOCATION_BUCKET, LOCATION_COLUMNS, LOCATION_TYPES, Table
from casemart.scratch import materialize
from casemart.sources.store import Transaction
from casemart.streaming.sink import BATCHES_PER_COMPACTION, Sink

MAX_SESSION_GAP = timedelta(hours=72)

REPORTING_SESSIONS = Table(
    "reporting_sessions",
    {
        **LOCATION_TYPES,
        "first_received": "timestamp_ntz",
        "last_received": "timestamp_ntz",
        "report_rows": "bigint",
        "total_confirmed": "double",
    },
    partition=f"concat({LOCATION_BUCKET}, '_', trunc(CAST(last_received AS date), 'month'))",
)
ALERTS = Table(
    "alerts", {**LOCATION_TYPES, "alert_date": "date", "total_confirmed": "double"}
)
# Each location's running total and its first day above the threshold. If that day is still open, a
# correction can cancel the pending alert.
RECEIVED_TOTALS = Table(
    "received_totals",
    {
        **LOCATION_TYPES,
        "total_confirmed": "double",
        "alert_date": "date",
        "alert_total": "double",
    },
    partition=LOCATION_BUCKET,
)
# Single-row table: the open day (all earlier days are closed) and whether it has received any rows.
OPEN_DAY = Table("open_day", {"day": "date", "has_rows": "boolean"})


def start_reporting_sessions(
    feed: DataFrame, sink: Sink, max_pause: timedelta = MAX_SESSION_GAP
) -> StreamingQuery:
    """Sessionize each location's reports, splitting on gaps longer than ``max_pause``.

    Spark's ``session_window`` only emits a session once the watermark has closed it. This job also
    stores open sessions, and an out-of-order row can still merge two sessions.
    """
    report_intervals = get_valid_reports(feed).select(
        *LOCATION_COLUMNS,
        F.col("received_at").alias("first_received"),
        F.col("received_at").alias("last_received"),
        F.lit(1).alias("report_rows"),
        F.col("confirmed").alias("total_confirmed"),
    )

    def update_sessions(txn: Transaction, batch_df: DataFrame) -> None:
        def merge_with_batch(stored_sessions: DataFrame) -> DataFrame:
            intervals = stored_sessions.unionByName(batch_df)
            return merge_sessions(
                intervals,
                LOCATION_COLUMNS,
                "first_received",
                "last_received",
                max_pause,
            )

        # Sessions that ended more than max_pause before a bucket's earliest new row cannot change.
        cutoff_month = F.trunc(
            (F.min("first_received") - max_pause).cast("date"), "month"
        ).cast("string")
        buckets = batch_df.groupBy(F.expr(LOCATION_BUCKET).cast("string"))
        cutoff_by_bucket = dict(buckets.agg(cutoff_month).collect())
        affected_partitions = {
            f"{bucket}_{month}" for bucket, month in cutoff_by_bucket.items()
        }
        for segment in txn.segments(REPORTING_SESSIONS):
            bucket, month = segment.partition.split("_")
            if bucket in cutoff_by_bucket and month >= cutoff_by_bucket[bucket]:
                affected_partitions.add(segment.partition)
        txn.rewrite(REPORTING_SESSIONS, affected_partitions, merge_with_batch)

    return sink.start(REPORTING_SESSIONS.name, report_intervals, update_sessions)


def start_threshold_alerts(
    feed: DataFrame,
    sink: Sink,
    threshold: float = CASE_THRESHOLD,
    accept_late: bool = False,
) -> StreamingQuery:
    """Append one alert per location, for the first day its closing total exceeds ``threshold``.

    A day closes when a row for a later day arrives, so an error corrected the same day raises no
    alert; :func:`close_last_day` closes the final day. Input must therefore arrive in
    ``received_at`` order. A late row for a closed day fails the job, unless ``accept_late`` is set,
    in which case it counts toward the open day.
    """

    def update_alerts(txn: Transaction, reports: DataFrame) -> None:
        open_day = _read_open_day(txn)
        if accept_late:
            reports = reports.withColumn("day", F.greatest("day", F.lit(open_day)))
        daily_totals = materialize(
            reports.groupBy(*LOCATION_COLUMNS, "day").agg(
                *sum_columns("total_confirmed")
            )
        )
        first_day, last_day = daily_totals.agg(F.min("day"), F.max("day")).first()
        if first_day is None:
            return
        open_day = open_day or first_day
        if first_day < open_day:
            raise SourceError(
                f"Rows received on {first_day} arrived after that day was closed."
            )
        txn.merge(
            RECEIVED_TOTALS,
            daily_totals,
            lambda stored, new: _accumulate_daily_totals(
                stored, new, open_day, threshold
            ),
        )
        _close_days(txn, open_day, last_day)

    valid_reports = get_valid_reports(feed).select(
        *LOCATION_COLUMNS,
        calendar_day("received_at").alias("day"),
        F.col("confirmed").alias("total_confirmed"),
    )
    return sink.start(ALERTS.name, valid_reports, update_alerts)


def close_last_day(spark: SparkSession, sink: Sink) -> None:
    """Close the open day and emit its alerts. Call this after that day's feed has ended."""
    txn = Transaction(spark, sink.root)
    state = txn.read(OPEN_DAY).first()
    if state is not None and state.has_rows:
        _close_days(txn, state.day, state.day + timedelta(days=1), has_rows=False)
        txn.commit()


def _read_open_day(txn: Transaction) -> date | None:
    state = txn.read(OPEN_DAY).first()
    return state and state.day


def _accumulate_daily_totals(
    stored_totals: DataFrame, daily_totals: DataFrame, open_day: date, threshold: float
) -> DataFrame:
    """Update running totals and first breaches. ``daily_totals`` must not contain closed days."""
    emitted_alert = F.when(
        F.col("alert_date") < open_day, F.struct("alert_date", "alert_total")
    )
    previous_totals = stored_totals.select(
        *LOCATION_COLUMNS,
        "total_confirmed",
        F.lit(open_day).alias("day"),
        emitted_alert.alias("raised"),
    )
    end_of_day_total = F.struct(
        F.col("day").alias("alert_date"), F.col("total_confirmed").alias("alert_total")
    )
    candidate_alert = F.when(exceeds_case_threshold(threshold), end_of_day_total)
    location_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("day")
    return (
        previous_totals.unionByName(daily_totals, allowMissingColumns=True)
        .withColumn("total_confirmed", F.sum("total_confirmed").over(location_window))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.max_by("total_confirmed", "day").alias("total_confirmed"),
            F.min(F.coalesce("raised", candidate_alert)).alias("alert"),
        )
        .select(*LOCATION_COLUMNS, "total_confirmed", "alert.*")
    )


def _close_days(
    txn: Transaction, first_day: date, next_open_day: date, has_rows: bool = True
) -> None:
    """Append the alerts dated in ``[first_day, next_open_day)`` and advance the open day."""
    if first_day < next_open_day:
        is_newly_closed = (F.col("alert_date") >= first_day) & (
            F.col("alert_date") < next_open_day
        )
        alerts = txn.read(RECEIVED_TOTALS).where(is_newly_closed)
        txn.append(ALERTS, alerts.withColumn("total_confirmed", F.col("alert_total")))
        txn.compact(ALERTS, BATCHES_PER_COMPACTION)
    state = {"day": F.lit(next_open_day), "has_rows": F.lit(has_rows)}
    txn.overwrite(OPEN_DAY, txn.spark.range(1, numPartitions=1).withColumns(state))
