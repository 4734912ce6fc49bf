"""Tests for streaming jobs that are stopped and restarted between out-of-order input batches."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from casemart.operators.cleaning import get_valid_reports
from casemart.schemas import (
    CASE_FEED,
    COUNT_COLUMNS,
    CUMULATIVE_FEED,
    FACT_CASES,
    REPORT_COLUMNS,
)
from casemart.sources.store import Transaction, Snapshot
from casemart.sources.tables import read_table
from casemart.sources.warehouse import copy_warehouse, open_star
from casemart.streaming import dashboards, loading, monitoring
from casemart.streaming.arrivals import read_parquet_stream, read_csv_stream
from casemart.streaming.sink import LARGE_STATE_CONF, Sink
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import HEADER, make_feed_with_unclosed_quotes, make_df

MONDAY = datetime(2024, 3, 4)
HOUR = timedelta(hours=1)


@pytest.fixture
def sink(tmp_path) -> Sink:
    return Sink(f"{tmp_path}/store")


@pytest.fixture
def deliver(spark, tmp_path, sink):
    """Write each batch to the landing directory and rerun the job until it has caught up."""

    def run(start_query, *batches, table=CASE_FEED):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
            start_query(
                read_parquet_stream(spark, f"{tmp_path}/landing", table), sink
            ).awaitTermination()

    return run


@pytest.fixture
def feed(spark, odd_dataset):
    return read_table(spark, odd_dataset, CASE_FEED)


@pytest.fixture
def reports(feed):
    return get_valid_reports(feed).select(*REPORT_COLUMNS).collect()


def split_by_row_id_parity(df):
    return [df.where(F.pmod("row_id", F.lit(2)) == parity) for parity in (0, 1)]


def lines(spark, *events):
    """Build a case feed DataFrame from (province, hours since MONDAY, confirmed count) tuples."""
    rows = [
        (
            0,
            "3/1/2024",
            province,
            "Alpha",
            float(cases),
            0.0,
            0.0,
            None,
            MONDAY + hours * HOUR,
        )
        for province, hours, cases in events
    ]
    return make_df(spark, CASE_FEED.ddl, rows)


def aggregate_by_keys(reports, get_keys) -> dict:
    groups = defaultdict(list)
    for report in reports:
        for key in get_keys(report):
            groups[key].append(report)
    return {
        key: (
            len(rows),
            *[sum(row[column] for row in rows) for column in COUNT_COLUMNS],
        )
        for key, rows in groups.items()
    }


def test_star_load(spark, odd_dataset, deliver, sink, feed, reports):
    before = open_star(spark, copy_warehouse(spark, odd_dataset, sink.root))
    deliver(loading.start_star_load, *split_by_row_id_parity(feed))
    after = open_star(spark, sink.root)

    expected = rows_of(before.flat_facts(), *REPORT_COLUMNS) + reports
    assert_same_rows(after.flat_facts().select(*REPORT_COLUMNS), expected)
    new_keys = sorted(
        rows_of(loading.summarize_load(before, after).where("is_new"), "location_id")
    )
    assert new_keys and new_keys == [
        (1005 + offset,) for offset in range(len(new_keys))
    ]


def test_new_stream_into_copied_warehouse_is_not_treated_as_replay(
    spark, deliver, sink, folder
):
    deliver(loading.start_star_load, lines(spark, ("North", 0, 1)))
    copy_sink = Sink(copy_warehouse(spark, sink.root))
    lines(spark, ("North", 1, 2)).write.parquet(folder)
    loading.start_star_load(
        read_parquet_stream(spark, folder, CASE_FEED), copy_sink
    ).awaitTermination()
    assert_same_rows(
        copy_sink.read(spark, FACT_CASES).select("confirmed"), [(1,), (2,)]
    )


def test_incoming_csv_files_are_loaded_and_compacted(
    spark, sink, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "BATCHES_PER_COMPACTION", 2)
    (tmp_path / "landing").mkdir()
    for day in (1, 2, 3):
        (tmp_path / f"landing/{day}.csv").write_text(
            f'{HEADER}\n6/{day}/2020,"a\nb",NA,{day},,\n'
        )
        stream_df = read_csv_stream(spark, f"{tmp_path}/landing", multi_line=True)
        loading.start_star_load(stream_df, sink).awaitTermination()

    snapshot = Snapshot(spark, sink.root)
    assert (snapshot.version, len(snapshot.segments(FACT_CASES))) == (3, 1)
    expected = [(date(2020, 6, day), "a\nb", "", day, 0, 0) for day in (1, 2, 3)]
    assert_same_rows(
        open_star(spark, sink.root).flat_facts().select(*REPORT_COLUMNS), expected
    )


# These CSV inputs are intentionally malformed.
@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n6/1/2020,North,Alpha,1,204,0,0\n",
        f"{HEADER.replace('Deaths', 'Dead')}\n",
        make_feed_with_unclosed_quotes([10]),
    ],
    ids=["long_record", "other_header", "open_quote"],
)
def test_malformed_csv_file_fails_the_stream(spark, sink, tmp_path, text, multi_line):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/feed.csv").write_text(text)
    stream_df = read_csv_stream(spark, f"{tmp_path}/landing", multi_line=multi_line)
    with pytest.raises(StreamingQueryException, match="feed.csv"):
        loading.start_star_load(stream_df, sink).awaitTermination()
    assert Snapshot(spark, sink.root).version == 0


def test_running_query_picks_up_new_files(spark, tmp_path):
    sink = Sink(f"{tmp_path}/store", interval="100 milliseconds")
    landing_dir = f"{tmp_path}/landing"
    Path(landing_dir).mkdir()
    query = dashboards.start_daily_curve(
        read_parquet_stream(spark, landing_dir, CASE_FEED), sink
    )
    try:
        for total in (5, 10):
            lines(spark, ("North", 0, 5)).write.mode("append").parquet(landing_dir)
            query.processAllAvailable()
            assert (
                sink.read(spark, dashboards.DAILY_CURVE).first().total_confirmed
                == total
            )
    finally:
        query.stop()


def test_deduplication_appends_each_report_when_first_seen(
    spark, deliver, sink, feed, reports
):
    first_df, second_df = split_by_row_id_parity(feed)
    deliver(loading.start_deduplication, first_df)
    first_batch_reports = set(rows_of(get_valid_reports(first_df), *REPORT_COLUMNS))
    assert_same_rows(sink.read(spark, loading.DISTINCT_REPORTS), first_batch_reports)
    deliver(loading.start_deduplication, second_df, first_df)
    assert_same_rows(sink.read(spark, loading.DISTINCT_REPORTS), set(reports))

    assert any(Path(sink.root).rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_CONF)


def test_daily_curve(spark, deliver, sink, feed, reports):
    deliver(dashboards.start_daily_curve, *split_by_row_id_parity(feed))
    daily_totals = aggregate_by_keys(reports, lambda report: [report.full_date])
    expected = [(day, *totals[:2]) for day, totals in daily_totals.items()]
    assert_same_rows(sink.read(spark, dashboards.DAILY_CURVE), expected)


def test_sliding_weeks(spark, deliver, sink, feed, reports):
    deliver(dashboards.start_sliding_weeks, *split_by_row_id_parity(feed))
    window_totals = aggregate_by_keys(
        reports,
        lambda row: [
            (row.country_region, row.full_date + timedelta(n)) for n in range(7)
        ],
    )
    expected = [(*window, *totals) for window, totals in window_totals.items()]
    assert_same_rows(sink.read(spark, dashboards.SLIDING_WEEKS), expected)


def test_fatality_ranking_drops_country_no_longer_above_threshold(spark, deliver, sink):
    def ingest_and_get_rankings(cases):
        deliver(dashboards.start_country_rankings, lines(spark, ("North", 0, cases)))
        return dict(
            rows_of(sink.read(spark, dashboards.COUNTRY_RANKINGS), "ranking", "value")
        )

    other_rankings = {"deaths": 0, "recovered": 0}
    assert ingest_and_get_rankings(50_001) == {
        "confirmed": 50_001,
        "fatality_rate": 0,
        **other_rankings,
    }
    assert ingest_and_get_rankings(-1) == {"confirmed": 50_000, **other_rankings}


def test_latest_totals(spark, odd_dataset, deliver, sink):
    feed_df = read_table(spark, odd_dataset, CUMULATIVE_FEED)
    deliver(
        dashboards.start_latest_totals,
        *split_by_row_id_parity(feed_df),
        table=CUMULATIVE_FEED,
    )
    sorted_df = feed_df.dropna(subset="report_date").orderBy(
        "report_date", "received_at", "row_id"
    )
    latest_by_location = {
        ("Unknown" if province is None else province, country or ""): (
            day,
            row_id,
            *totals,
        )
        for row_id, day, province, country, *totals, _ in sorted_df.collect()
    }
    expected = [(*location, *report) for location, report in latest_by_location.items()]
    assert_same_rows(dashboards.read_latest_totals(spark, sink), expected)


def test_late_row_merges_two_sessions(spark, configure, deliver, sink):
    # DST starts in this time zone on Sunday of the test week and must not affect the sessions.
    configure("spark.sql.session.timeZone", "America/New_York")

    def read_sessions():
        sessions_df = sink.read(spark, monitoring.REPORTING_SESSIONS)
        rows = rows_of(sessions_df, "first_received", "last_received", "report_rows")
        return [
            ((first - MONDAY) / HOUR, (last - MONDAY) / HOUR, n)
            for first, last, n in rows
        ]

    events = [("North", hours, 1) for hours in (0, 0, 144, 216.5)]
    deliver(monitoring.start_reporting_sessions, lines(spark, *events))
    assert_same_rows(read_sessions(), [(0, 0, 2), (144, 144, 1), (216.5, 216.5, 1)])
    deliver(monitoring.start_reporting_sessions, lines(spark, ("North", 72, 1)))
    assert_same_rows(read_sessions(), [(0, 144, 4), (216.5, 216.5, 1)])


def test_old_session_partitions_are_not_rewritten(spark, deliver, sink):
    def ingest_and_get_segment_paths(*days):
        events = [("North", 24 * day, 1) for day in days]
        deliver(monitoring.start_reporting_sessions, lines(spark, *events))
        segments = Snapshot(spark, sink.root).segments(monitoring.REPORTING_SESSIONS)
        return {segment.partition.split("_")[1]: segment.path for segment in segments}

    before = ingest_and_get_segment_paths(-30, 27)
    after = ingest_and_get_segment_paths(29)
    assert after.keys() == {"2024-02-01", "2024-04-01"}
    assert after["2024-02-01"] == before["2024-02-01"]
    session_sizes_df = sink.read(spark, monitoring.REPORTING_SESSIONS).select(
        "report_rows"
    )
    assert_same_rows(session_sizes_df, [(1,), (2,)])


def test_alerts_use_end_of_day_totals(spark, deliver, sink):
    def read_alerts():
        return rows_of(sink.read(spark, monitoring.ALERTS).drop("country_region"))

    start = monitoring.start_threshold_alerts
    deliver(
        start,
        lines(spark, ("Real", 1, 60_000), ("Typo", 2, 90_000), ("Edge", 3, 50_000)),
    )
    assert read_alerts() == []
    deliver(
        start,
        lines(spark, ("Typo", 20, -89_000), ("Real", 21, 5), ("Real", 30, -20_000)),
    )
    assert read_alerts() == [("Real", date(2024, 3, 4), 60_005)]
    deliver(start, lines(spark, ("Real", 50, 70_000), ("Edge", 80, 1)))
    for _ in range(2):
        monitoring.close_last_day(spark, sink)
    expected = [("Real", date(2024, 3, 4), 60_005), ("Edge", date(2024, 3, 7), 50_001)]
    assert_same_rows(read_alerts(), expected)


def test_row_for_closed_day_fails_alert_stream_unless_accept_late_is_set(
    spark, deliver, sink
):
    start = monitoring.start_threshold_alerts
    deliver(start, lines(spark, ("North", 1, 10), ("North", 30, 10)))
    with pytest.raises(
        StreamingQueryException, match="2024-03-04 arrived after that day"
    ):
        deliver(start, lines(spark, ("North", 2, 60_000)))
    deliver(partial(start, accept_late=True), lines(spark, ("South", 50, 1)))
    alerts_df = sink.read(spark, monitoring.ALERTS)
    assert rows_of(alerts_df) == [("North", "Alpha", date(2024, 3, 5), 60_020)]


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (dashboards.start_latest_totals, dashboards.LATEST_TOTALS),
        (monitoring.start_reporting_sessions, monitoring.REPORTING_SESSIONS),
        (monitoring.start_threshold_alerts, monitoring.RECEIVED_TOTALS),
    ],
    ids=["latest_totals", "sessions", "alerts"],
)
def test_single_location_batch_rewrites_one_bucket(spark, deliver, sink, start, table):
    def ingest_and_get_segments(*events):
        batch_df = lines(spark, *events).withColumn("report_date", F.lit(MONDAY.date()))
        deliver(
            start,
            batch_df,
            table=CUMULATIVE_FEED if "report_date" in table.types else CASE_FEED,
        )
        return set(Snapshot(spark, sink.root).segments(table))

    before = ingest_and_get_segments(
        *[(f"Province {number}", 0, 1) for number in range(100)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("*/*/*"))
    after = ingest_and_get_segments(("Province 7", 1, 1))
    assert len(before) > 10 and len(after - before) == len(before - after) == 1
    assert sink.read(spark, table).count() == 100
    assert set(checkpoint_dir.glob("*/*/*")) <= scratch_before


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    ("start", "table", "column", "expected"),
    [
        (loading.start_deduplication, loading.DISTINCT_REPORTS, "confirmed", [3, 4]),
        (dashboards.start_daily_curve, dashboards.DAILY_CURVE, "total_confirmed", [10]),
        (
            dashboards.start_sliding_weeks,
            dashboards.SLIDING_WEEKS,
            "total_confirmed",
            [10] * 7,
        ),
    ],
    ids=["updated_state", "complete_state", "stored_state"],
)
def test_rows_are_applied_exactly_once_after_mid_batch_crash(
    spark, deliver, sink, monkeypatch, committed, start, table, column, expected
):
    original_commit = Transaction.commit

    def failing_commit(txn, batch):
        if committed:
            original_commit(txn, batch)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        deliver(start, lines(spark, ("North", 0, 3)))
    deliver(start, lines(spark, ("North", 1, 3), ("North", 2, 4)))
    assert_same_rows(
        sink.read(spark, table).select(column), [(value,) for value in expected]
    )
