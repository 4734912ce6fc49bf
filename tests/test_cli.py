"""Tests for the CLI, run in-process with the test SparkSession."""

import pytest

from casemart.cli import main
from casemart.schemas import CASE_FEED
from casemart.sources.tables import read_table
from casemart.streaming.dashboards import DAILY_CURVE
from casemart.streaming.monitoring import ALERTS
from casemart.streaming.sink import Sink
from tests.comparison import rows_of
from tests.datasets import EXAMPLE_FEED, HEADER


@pytest.fixture
def casemart(spark, capsys):
    def run_cli(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


@pytest.mark.parametrize("storage", ["folder", "database"])
def test_etl_and_reporting_end_to_end(casemart, configure, database, tmp_path, storage):
    feed = tmp_path / "feed.csv"
    staging = tmp_path / "staging"
    warehouse = tmp_path / "warehouse"
    feed.write_text(EXAMPLE_FEED, encoding="utf-8")
    if storage == "database":
        configure("spark.casemart.jdbc.url", database.url)
        warehouse = "jdbc"

    output = casemart("etl", feed, staging, warehouse, "--batch", "june")
    assert "11 valid rows; dropped 1 sentinel, 1 missing_date, 2 invalid_date" in output
    casemart("load", staging, warehouse, "--batch", "june")
    assert "true" in casemart("reconcile", staging, warehouse)
    assert "Autres" in casemart("reports", warehouse, tmp_path / "reports")
    assert "125.0" in casemart("dashboard", warehouse, "--country", "Zeta")
    assert "|recovery_rate |26.53" in casemart("dashboard", warehouse)
    assert "Delta, South" in casemart("countries", warehouse)
    assert "26.53%" in casemart("countries", warehouse, "1", "x")
    statement = "SELECT province_state FROM dim_location WHERE country_region = :name"
    assert "North" in casemart("sql", warehouse, statement, "--set", "name=Beta")
    alias_args = ["SELECT count(*) FROM facts", "--alias", "fact_cases=facts"]
    assert "|11 " in casemart("sql", warehouse, *alias_args)


def test_runs_job_by_name_with_parameters(spark, casemart, tmp_path):
    feed = tmp_path / "feed.csv"
    warehouse = tmp_path / "warehouse"
    output_path = tmp_path / "result"
    feed.write_text(EXAMPLE_FEED, encoding="utf-8")
    casemart("restate", feed, warehouse)
    casemart("restate", feed, warehouse)
    assert "fact_cases" in casemart("compact", warehouse)

    assert "top_countries_confirmed: The countries" in casemart("jobs")
    casemart(
        "--save",
        output_path,
        "run",
        "top_countries_confirmed",
        warehouse,
        "--set",
        "limit=1",
    )
    assert rows_of(spark.read.parquet(str(output_path))) == [("Alpha", 83100)]


def test_rescue_loads_rows_and_repair_removes_rows_missing_from_staging(
    casemart, tmp_path
):
    feed = tmp_path / "feed.csv"
    staging = tmp_path / "staging"
    warehouse = tmp_path / "warehouse"
    feed.write_text(
        f"RowId,{HEADER}\n1,6/1/2020,North,Alpha,5,0,0\n2,6/2/20,North,Alpha,77,0,0\n"
    )
    casemart("etl", feed, staging, warehouse)
    casemart("rescue", feed, warehouse, tmp_path / "quarantine")
    assert "82.0" in casemart("reconcile", staging, warehouse)
    assert "77.0" in casemart("repair", staging, warehouse)
    assert "true" in casemart("reconcile", staging, warehouse)


def test_stream_processes_available_data_and_terminates(
    spark, casemart, odd_dataset, tmp_path
):
    read_table(spark, odd_dataset, CASE_FEED).write.parquet(f"{tmp_path}/arrivals")
    casemart("stream", "daily_curve", tmp_path / "arrivals", tmp_path / "store")
    assert not Sink(f"{tmp_path}/store").read(spark, DAILY_CURVE).isEmpty()


def test_close_last_day_emits_pending_alerts(spark, casemart, tmp_path, folder):
    (tmp_path / "arrivals").mkdir()
    (tmp_path / "arrivals/feed.csv").write_text(
        f'{HEADER}\n6/1/2020,"a\nb",Alpha,11,0,0\n'
    )
    options = ["--csv", "--multi-line", "--set", "threshold=10", "--close-last-day"]
    casemart("stream", "threshold_alerts", tmp_path / "arrivals", folder, *options)
    assert rows_of(Sink(folder).read(spark, ALERTS), "province_state") == [("a\nb",)]


def test_user_errors_print_message_and_exit_nonzero(casemart, tmp_path):
    assert "Cannot read fact_cases" in casemart("dashboard", tmp_path, status=1)
    assert "spark.casemart.jdbc.url" in casemart("dashboard", "jdbc", status=1)
    assert "no job" in casemart("run", "nonsense", tmp_path, status=1)
    assert "are: limit" in casemart(
        "run", "weekly_hotspots", tmp_path, "--set", "n=3", status=1
    )
    assert "Parquet" in casemart(
        "stream", "latest_totals", tmp_path, tmp_path, "--csv", status=1
    )
