"""Tests for saved reports, ad hoc SQL, the summary table and the denormalized export."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casemart.errors import SourceError, StatementError
from casemart.operators.star import Star
from casemart.plans.loading.loader import run_etl
from casemart.plans.publishing import export, summary
from casemart.plans.reports.adhoc import country_drilldown, run_sql
from casemart.plans.reports.dashboards import batch_reports, dashboard_page
from casemart.plans.reports.saved import WINTER_WAVE
from casemart.sources.feeds import read_feed
from casemart.sources.warehouse import copy_warehouse, open_star
from tests import datasets
from tests.comparison import assert_same_rows, rows_of

REPORTS = {
    "confirmed_by_date",
    "top_confirmed",
    "top_recovered",
    "fatality_rate",
    "deaths_share",
}


def test_saved_reports_overwrite_previous_run(
    spark, odd_dataset, empty_dataset, tmp_path
):
    batch_reports(spark, odd_dataset, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == REPORTS
    batch_reports(spark, empty_dataset, str(tmp_path))
    assert all(spark.read.parquet(f"{tmp_path}/{name}").isEmpty() for name in REPORTS)


@pytest.mark.parametrize("job", [batch_reports, dashboard_page])
def test_unreadable_warehouse_raises_source_error(spark, tmp_path, job):
    with pytest.raises(SourceError, match=f"Cannot read fact_cases at {tmp_path}"):
        job(spark, str(tmp_path))
    datasets.write(tmp_path)
    # Intentionally corrupt the file.
    (tmp_path / "dim_date.parquet").write_text("this is not a Parquet file")
    with pytest.raises(SourceError, match="Cannot read dim_date"):
        job(spark, str(tmp_path))


def test_query_parameters_are_treated_as_literals(spark, odd_dataset):
    # Synthetic SQL injection attempt.
    payload = "x' OR '1'='1"
    assert country_drilldown(spark, odd_dataset, payload, *WINTER_WAVE).isEmpty()
    assert (
        dashboard_page(spark, odd_dataset, payload).where("panel = 'country'").isEmpty()
    )
    for value in (payload, "\\' --", "{dim_date}", ":value", "${spark.master}"):
        assert rows_of(
            run_sql(spark, odd_dataset, "SELECT :value", {"value": value})
        ) == [(value,)]


def test_run_sql_preserves_sort_order_and_leaves_no_temp_views(spark, odd_dataset):
    statement = (
        "SELECT '{}', location_id FROM dim_location ORDER BY 2 DESC -- newest first\n;"
    )
    rows = rows_of(run_sql(spark, odd_dataset, statement))
    assert rows == sorted(rows, reverse=True) and rows[0] == ("{}", 1004)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE fact_cases",
        "INSERT OVERWRITE DIRECTORY 'out' USING parquet SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; SELECT 2",
        "SELECT (SELECT java_method('java.lang.System', 'getProperty', 'java.version'))",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'java.version')",
        "SELECT TRANSFORM (date_id) USING 'cat' FROM dim_date",
        f"SELECT * FROM text.`{__file__}`",
    ],
)
def test_run_sql_rejects_unsafe_statements(spark, odd_dataset, statement):
    with pytest.raises(StatementError):
        run_sql(spark, odd_dataset, statement)


def test_incremental_summary_refresh_matches_warehouse_totals(
    spark, odd_dataset, tmp_path
):
    folder = str(tmp_path)
    feed_df = read_feed(spark, odd_dataset)
    assert summary.initialize_summary(spark, odd_dataset, folder)
    for received_df in (feed_df.where("row_id > 5e11"), feed_df):
        assert len(summary.refresh_summary(spark, received_df, "feed", folder)) == 3
    assert summary.refresh_summary(spark, feed_df, "feed", folder) == []
    assert not summary.initialize_summary(spark, odd_dataset, folder)

    warehouse = copy_warehouse(spark, odd_dataset)
    run_etl(spark, odd_dataset, None, warehouse)
    expected = rows_of(open_star(spark, warehouse).country_day_totals())
    assert_same_rows(summary.read_summary(spark, folder), expected)


def test_export_month_overwrites_only_its_partition(spark, odd_dataset, tmp_path):
    star = open_star(spark, odd_dataset)
    export.export_all(star, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    row_count = export.read_export(spark, str(tmp_path)).count()

    revised_star = Star.of(
        star.locations, star.dates, star.facts.withColumn("suspected", F.lit(8))
    )
    export.export_month(revised_star, str(tmp_path), 2024, 2)
    changed_files = files_before ^ set(tmp_path.rglob("*.parquet"))
    assert {file.parent.relative_to(tmp_path) for file in changed_files} == {
        Path("year=2024/month=2")
    }
    exported_df = export.read_export(spark, str(tmp_path))
    assert exported_df.count() == row_count
    assert exported_df.where("(suspected = 8) <> (month = 2)").isEmpty()

    star_without_facts = Star.of(star.locations, star.dates, star.facts.limit(0))
    export.export_month(star_without_facts, str(tmp_path), 2024, 2)
    remaining_df = export.read_export(spark, str(tmp_path))
    assert (
        remaining_df.count()
        == star.flat_facts().where("month <> 2").count()
        < row_count
    )
