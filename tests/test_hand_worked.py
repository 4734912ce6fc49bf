"""Tests that run jobs on a small synthetic dataset and check manually calculated results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from casemart.plans.loading import intake, members, repair, rescue
from casemart.plans.models import delays, forecasts
from casemart.plans.quality import audit, feed, reconciliation
from casemart.plans.reports import countries, drilldowns
from casemart.plans.steps import reporting
from casemart.plans.trends import (
    corrections,
    cumulative,
    fatality,
    locations,
    revisions,
)
from casemart.schemas import CASE_FEED, CUMULATIVE_FEED
from casemart.sources.warehouse import apply_once, copy_warehouse, open_star
from tests import datasets
from tests.comparison import assert_same_rows, rows_of

JAN_25 = date(2024, 1, 25)
JAN_31 = date(2024, 1, 31)
FEB_8 = date(2024, 2, 8)
FEB_10 = date(2024, 2, 10)
FEB_20 = date(2024, 2, 20)
NORTH = ("North", "Alpha")
SOUTH = ("South", "Alpha")
EAST = ("East", "Beta")
WEST = ("West", "")


def march_date(day: int) -> date:
    return date(2024, 3, day)


def at(month: int, day: int) -> datetime:
    return datetime(2024, month, day, 12)


@pytest.fixture(scope="module")
def dataset(tmp_path_factory) -> str:
    dates_by_id = {3: JAN_25, 1: JAN_31, 2: FEB_8, 4: date(2024, 2, 9)}
    return datasets.write(
        tmp_path_factory.mktemp("by-hand"),
        dim_location=[
            (1, *NORTH),
            (2, *SOUTH),
            (3, *EAST),
            (4, *WEST),
            (5, "Idle", "Beta"),
        ],
        dim_date=[
            datasets.make_date_member(date_id, day)
            for date_id, day in dates_by_id.items()
        ],
        fact_cases=[
            *[(1, 3, 100, 1, 0, 0)] * 2,
            (1, 1, 10, 2, 5, 0),
            (2, 2, 90, 6, 0, 0),
            (3, 3, 40, 0, 0, 0),
            (3, 2, 160, 4, 10, 0),
            (4, 2, -50, 0, 0, 0),
            (0, 3, 7, 0, 0, 0),
        ],
        staged_feed=[
            (JAN_25, *NORTH, 100, 1, 0, 0),
            (JAN_31, *NORTH, 10, 2, 5, 0),
            (FEB_8, *SOUTH, 95, 6, 0, 0),
            (JAN_25, *EAST, 40, 0, 0, 0),
            (FEB_8, *EAST, 160, 4, 10, 0),
            (FEB_8, "West", None, -50, 0, 0, 0),
            *[(FEB_10, "New", "Beta", 3, 0, 0, 0)] * 2,
        ],
        case_feed=[
            (1, "1/25/2024", *NORTH, 5, 0, 0, None, at(1, 25)),
            (2, "2024-01-25", *NORTH, 5, 0, 0, "again", at(1, 30)),
            (3, "1/31/2024", *SOUTH, -1, None, 0, None, at(2, 1)),
            (4, "2/20/2024", None, "Alpha", 8, 0, 0, None, at(2, 20)),
            (5, "0", *NORTH, 9, 0, 0, None, at(2, 20)),
            (6, "2/22/2024", "West", "NA", 2, 0, 0, None, at(2, 20)),
        ],
        cumulative_feed=[
            (1, march_date(4), *NORTH, 10, 1, None, at(3, 4)),
            (2, march_date(4), *NORTH, 12, 1, None, at(3, 5)),
            (3, march_date(7), *NORTH, 11, None, 3, at(3, 18)),
            (4, march_date(11), None, "Alpha", 5, 0, 0, at(3, 11)),
        ],
        feed_lines=[
            (1, 1, "a,b,c,d"),
            (1, 2, "1,2,3,NA"),
            (1, 3, "-4,2.5,12 cases"),
            (1, 4, ",1"),
        ],
    )


EXPECTED = {
    intake.csv_infer_schema: [
        (1, 1, "a", "integer", 2, 1),
        (1, 2, "b", "double", 3, 0),
        (1, 3, "c", "text", 2, 1),
        (1, 4, "d", "empty", 0, 3),
    ],
    members.lookup_warehouse_keys: [
        (1, 1, 3, True),
        (2, 1, 3, True),
        (3, 2, 1, False),
        (4, None, None, False),
        (6, 4, None, False),
    ],
    drilldowns.location_rollup: [
        ("world", None, None, 450, 14, 15, None),
        ("country", "Alpha", None, 300, 10, 5, 200 / 3),
        ("country", "Beta", None, 200, 4, 10, 400 / 9),
        ("country", "", None, -50, 0, 0, -100 / 9),
        ("province", "Alpha", "North", 210, 4, 5, 70),
        ("province", "Alpha", "South", 90, 6, 0, 30),
        ("province", "Beta", "East", 200, 4, 10, 100),
        ("province", "", "West", -50, 0, 0, 100),
    ],
    drilldowns.monthly_country_ranking: [
        (date(2024, 1, 1), 1, "Alpha", 210, None, 84),
        (date(2024, 1, 1), 2, "Beta", 40, None, 16),
        (date(2024, 2, 1), 1, "Beta", 160, 2, 80),
        (date(2024, 2, 1), 2, "Alpha", 90, 1, 45),
        (date(2024, 2, 1), 3, "", -50, None, -25),
    ],
    reconciliation.reconcile_by_country_date: [
        ("Alpha", JAN_25, 1, 2, -100, -1, 0, False),
        ("Alpha", JAN_31, 1, 1, 0, 0, 0, True),
        ("Alpha", FEB_8, 1, 1, 5, 0, 0, False),
        ("Beta", JAN_25, 1, 1, 0, 0, 0, True),
        ("Beta", FEB_8, 1, 1, 0, 0, 0, True),
        ("Beta", FEB_10, 2, 0, 6, 0, 0, False),
        ("", FEB_8, 1, 1, 0, 0, 0, True),
    ],
    reconciliation.reconcile_rows: [
        (JAN_25, *NORTH, 100, 1, 0, 1, 2),
        (FEB_8, *SOUTH, 90, 6, 0, 0, 1),
        (FEB_8, *SOUTH, 95, 6, 0, 1, 0),
        (FEB_10, "New", "Beta", 3, 0, 0, 2, 0),
    ],
    feed.feed_quality_by_delivery: [
        (JAN_25, 1, 1, 0, 0, 0, 0, 5, 0),
        (date(2024, 1, 30), 1, 1, 0, 0, 0, 0, 5, 0),
        (date(2024, 2, 1), 1, 1, 0, 0, 1, 1, -1, 0),
        (FEB_20, 3, 2, 1, 1, 0, 0, 10, 9),
    ],
    feed.dedupe_feed: [
        (1, JAN_25, *NORTH, 5, 0, 0, 2),
        (3, JAN_31, *SOUTH, -1, 0, 0, 1),
        (4, FEB_20, "Unknown", "Alpha", 8, 0, 0, 1),
        (6, date(2024, 2, 22), *WEST, 2, 0, 0, 1),
    ],
    feed.reporting_delay: [
        ("Alpha", 4, 0, 1, 1.5, 0, 5, 5),
        ("", 0, 1, 0, None, None, None, None),
    ],
    audit.warehouse_audit: [
        ("facts_without_location", 1),
        ("facts_without_date", 0),
        ("unused_locations", 1),
        ("unused_dates", 1),
        ("repeated_location_days", 1),
        ("repeated_facts", 1),
        ("negative_facts", 1),
        ("blank_country_facts", 1),
        ("calendar_holes", 12),
    ],
    fatality.rolling_fatality_rate: [
        ("Alpha", JAN_25, 2, 0, None, 1),
        ("Alpha", JAN_31, 4, 0, None, 400 / 210),
        ("Alpha", FEB_8, 10, 200, 5, 10 / 3),
        ("Beta", JAN_25, 0, 0, None, 0),
        ("Beta", FEB_8, 4, 40, 10, 2),
        ("", FEB_8, 0, 0, None, 0),
    ],
    cumulative.cumulative_to_daily: [
        (*NORTH, march_date(4), 12, 1, None, None),
        (*NORTH, march_date(7), -1, None, 3, 3),
        ("Unknown", "Alpha", march_date(11), 5, 0, 0, None),
    ],
    cumulative.cumulative_totals_as_of: [
        (march_date(10), "Alpha", 1, 12, 1, 0),
        (march_date(17), "Alpha", 2, 17, 1, 0),
        (march_date(24), "Alpha", 2, 16, 1, 3),
    ],
    delays.nowcast_recent_days: [("Alpha", FEB_20, 8, 1 / 3, 24)],
    repair.repair_warehouse: [
        (*NORTH, JAN_25, 1, 0, 1, 100, 1, 0),
        (*NORTH, JAN_31, 0, 0, 1, 10, 2, 5),
        (*SOUTH, FEB_8, 1, 1, 1, 95, 6, 0),
        (*EAST, JAN_25, 0, 0, 1, 40, 0, 0),
        (*EAST, FEB_8, 0, 0, 1, 160, 4, 10),
        (*WEST, FEB_8, 0, 0, 1, -50, 0, 0),
        ("New", "Beta", FEB_10, 0, 2, 2, 6, 0, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_expected_rows(spark, dataset, job):
    assert_same_rows(job(spark, dataset), EXPECTED[job])


def test_country_scorecard_metrics(spark, dataset):
    scorecard_df = countries.country_scorecards(spark, dataset).where(
        "country_region = 'Beta'"
    )
    assert rows_of(scorecard_df) == [
        ("Beta", 200, 4, 10, 2, 5, "BETA", "200", "5.00%", "28.6%")
    ]


def test_calendar_rollup_aggregates_each_level(spark, dataset):
    rollup_df = drilldowns.calendar_rollup(spark, dataset).where(
        "country_region = 'Alpha'"
    )
    parent_periods = [("quarter", "2024-Q1"), ("year", "2024"), ("all", "all")]
    assert_same_rows(
        rollup_df.drop("country_region"),
        [
            ("month", "2024-01", 210, 4, 5, 1, 400 / 210),
            ("month", "2024-02", 90, 6, 0, 1, 20 / 3),
            *[(*period, 300, 10, 5, 2, 10 / 3) for period in parent_periods],
        ],
    )


def test_top_provinces_groups_remainder_as_others(spark, dataset):
    top_provinces_df = drilldowns.top_provinces_with_others(spark, dataset, slices=1)
    expected = [("Alpha", 1, "South", 6, 60), ("Alpha", 2, "Autres", 4, 40)]
    assert_same_rows(top_provinces_df.where("country_region = 'Alpha'"), expected)


def test_daily_trend_fills_date_gaps(spark, dataset):
    gap_rows = [
        (1, JAN_25 + timedelta(days), False, 0, 200, None) for days in range(1, 6)
    ]
    assert_same_rows(
        locations.location_daily_trend(spark, dataset).where("location_id = 1"),
        [(1, JAN_25, True, 200, 200, None), *gap_rows, (1, JAN_31, True, 10, 210, 30)],
    )


def test_reporting_steps_return_sorted_rows(spark, dataset, small_dataset):
    days = rows_of(
        reporting.days_in_order(spark, dataset), "full_date", "total_confirmed"
    )
    assert days == [(JAN_25, 247), (JAN_31, 10), (FEB_8, 200)]
    ranking = rows_of(reporting.countries_by_confirmed(spark, dataset))
    assert ranking == [("Alpha", 300), ("Beta", 200), ("", -50)]

    days = rows_of(reporting.days_in_order(spark, small_dataset))
    ranking = rows_of(reporting.countries_by_confirmed(spark, small_dataset))
    assert days == sorted(days) and ranking == sorted(
        ranking, key=lambda row: (-row[1], row[0])
    )


def test_negative_corrections_offset_earlier_then_later_counts(spark):
    daily_counts = [(5, -3, 0.1), (2, 1, 0.7), (-4, 4, 0.3), (1, -9, -0.3)]
    facts = [(1, day, *counts, 0) for day, counts in enumerate(daily_counts)]
    star = datasets.make_star(
        spark, [], [march_date(day) for day in (1, 2, 5, 6)], facts
    )
    adjusted_df = corrections.absorb_corrections(spark, star).orderBy("full_date")
    assert rows_of(adjusted_df.drop("location_id", "full_date")) == [
        (3, 0, 0.1, True),
        (0, 0, 0.7, True),
        (0, 0, 0, True),
        (1, 0, 0, True),
    ]


def test_repair_returns_change_log_and_is_idempotent(spark, dataset):
    warehouse = copy_warehouse(spark, dataset)
    changes_df = repair.repair(spark, dataset, warehouse)
    assert_same_rows(
        changes_df.select("location_id", "confirmed", "removed_rows", "added_rows"),
        [(0, 7, 1, 0), (1, 100, 1, 0), (2, 90, 1, 0), (2, 95, 0, 1), (6, 3, 0, 2)],
    )
    assert repair.repair(spark, dataset, warehouse).isEmpty()


def test_rescue_is_idempotent_and_quarantines_unrecoverable_rows(
    spark, dataset, folder
):
    raw_dates = [" 1/25/2024", "2/8/24 ", "2024-02-10T08:00:00", "31/1/2024"]
    raw_dates += ["1/2/2024", "2/30/24", "NA"]
    rows = [
        (n, text, *SOUTH, n, None, 0, None, at(3, 1))
        for n, text in enumerate(raw_dates)
    ]
    raw_df = datasets.make_df(spark, CASE_FEED.ddl, rows)
    warehouse = copy_warehouse(spark, dataset)
    for _ in range(2):
        assert_same_rows(
            rescue.rescue_rows(spark, raw_df, warehouse, folder),
            [
                (0, "padded", JAN_25, 2, 3, 0, 0, 0),
                (1, "short_year", FEB_8, 2, 2, 1, 0, 0),
                (2, "iso_time", FEB_10, 2, 5, 2, 0, 0),
                (3, "day_first", JAN_31, 2, 1, 3, 0, 0),
                (5, "invalid_date", *[None] * 6),
                (6, "missing_date", *[None] * 6),
            ],
        )
        assert open_star(spark, warehouse).facts.count() == 8 + 4
    quarantine_df = spark.read.parquet(folder).select(
        "observation_date", "deaths", "reason"
    )
    assert_same_rows(
        quarantine_df, [("2/30/24", None, "invalid_date"), ("NA", None, "missing_date")]
    )


def test_late_arriving_record_promotes_unchanged_record_to_new_version(spark, folder):
    def load_and_get_versions(*records):
        rows = [
            (n, march_date(4), *NORTH, cases, None, 0, at(3, day))
            for n, cases, day in records
        ]
        batch_df = datasets.make_df(spark, CUMULATIVE_FEED.ddl, rows)
        apply_once(batch_df, folder, None, revisions.add_issues)
        versions_df = revisions.read_versions(spark, folder)
        return sorted(
            rows_of(versions_df, "version_no", "row_id", "valid_from", "valid_to")
        )

    assert load_and_get_versions((1, 10, 4), (2, 10, 8)) == [(1, 1, at(3, 4), None)]
    assert load_and_get_versions((3, 99, 6), (4, 12, 6), (1, 10, 4)) == [
        (1, 1, at(3, 4), at(3, 6)),
        (2, 4, at(3, 6), at(3, 8)),
        (3, 2, at(3, 8), None),
    ]


def test_forecast_rejects_horizon_beyond_model_limit(spark, dataset):
    with pytest.raises(PySparkException, match="more than 14 days ahead"):
        forecasts.forecast_feed(spark, dataset, horizon_days=15)
