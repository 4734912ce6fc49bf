"""Tests for the physical plans of read-only jobs, which determine how well the jobs scale."""

import re

import pytest

from casemart import catalog
from casemart.operators.cleaning import clean_feed
from casemart.plans.reports import drilldowns
from casemart.sources.feeds import read_feed

JOBS = catalog.jobs()
SINGLE_SCAN_JOBS = {
    "fact_cases": [
        "confirmed_by_date",
        "top_countries_confirmed",
        "top_fatality_rate",
        "deaths_top_with_others",
        "home_summary",
        "global_totals",
        "home_winter_wave",
        "calendar_rollup",
        "top_provinces_with_others",
        "reconcile_totals",
        "reconcile_by_country_date",
        "reconcile_rows",
        "approx_count_quantiles",
        "reporting_gaps",
        "count_outliers",
        "absorb_corrections",
        "location_daily_trend",
        "location_milestones",
        "weekly_hotspots",
        "rolling_fatality_rate",
        "smooth_level_trend",
        "growth_rate_fit",
        "deaths_lag_model",
    ],
    "case_feed": ["feed_quality_by_delivery", "dedupe_feed", "reporting_delay"],
    "cumulative_feed": ["cumulative_to_daily"],
}


@pytest.fixture
def plan_of(spark, configure, capsys, small_dataset):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(job) -> str:
        JOBS.get(job, job)(spark, small_dataset).explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"{table}.parquet" in line]


@pytest.mark.parametrize(
    ("table", "job"),
    [(table, job) for table, jobs in SINGLE_SCAN_JOBS.items() for job in jobs],
)
def test_single_scan_without_nested_loops_python_udfs_or_forced_broadcasts(
    plan_of, no_broadcast, table, job
):
    plan = plan_of(job)
    assert len(find_table_scans(plan, table)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|Broadcast", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_cleaning_parses_each_date_once_and_never_shuffles(plan_of):
    plan = plan_of(lambda spark, dataset: clean_feed(read_feed(spark, dataset)))
    assert "Exchange" not in plan
    assert plan.count("try_cast") == 1


def test_ranking_prunes_columns_and_aggregates_before_join(plan_of):
    plan = plan_of("top_countries_confirmed")
    assert (
        "struct<location_id:bigint,confirmed:double>"
        in find_table_scans(plan, "fact_cases")[0]
    )
    assert re.search(
        r"TakeOrdered.*Join.*keys=\[location_id[^\n]*partial_sum", plan, re.DOTALL
    )


def test_country_filter_is_pushed_down_to_dimension_scan(plan_of):
    assert (
        "EqualTo(country_region,Val"
        in find_table_scans(plan_of("home_summary"), "dim_location")[0]
    )


def get_fact_plan_before_shuffle(plan: str) -> str:
    """Return the plan nodes between the fact table scan and the nearest downstream shuffle."""
    return plan.split("fact_cases.parquet")[0].split("Exchange hashpartitioning")[-1]


@pytest.mark.parametrize(
    "job", ["home_summary", "home_winter_wave", "country_facts", "members_of_country"]
)
def test_facts_are_filtered_by_country_before_shuffle(plan_of, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    semi_join_pattern = r"BroadcastHashJoin \[location_id.*LeftSemi"
    assert re.search(semi_join_pattern, get_fact_plan_before_shuffle(plan_of(job)))


def test_monthly_ranking_aggregates_facts_before_location_join(plan_of, monkeypatch):
    # Stub number_rows, which would otherwise truncate the lineage and hide the fact scan.
    monkeypatch.setattr(
        drilldowns, "number_rows", lambda df, *_: df.selectExpr("*", "1 AS number")
    )
    nodes = get_fact_plan_before_shuffle(plan_of("monthly_country_ranking"))
    assert re.search(r"keys=\[location_id.*partial_sum", nodes)


def test_date_filter_is_pushed_down_to_fact_scan(plan_of):
    assert "In(date_id" in find_table_scans(plan_of("growth_rate_fit"), "fact_cases")[0]


@pytest.mark.parametrize("job", ["weekly_hotspots", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(job))


def test_unused_remark_column_is_pruned(plan_of):
    assert "remark" not in plan_of("dedupe_feed")
