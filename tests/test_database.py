"""Tests for the JDBC warehouse backend, using embedded Derby in the test JVM."""

from dataclasses import replace
from datetime import date

import pytest

from casemart.errors import DatabaseError
from casemart.plans.loading.loader import load_staging
from casemart.plans.reports.adhoc import run_sql
from casemart.plans.reports.countries import country_summary
from casemart.schemas import DIM_LOCATION, FACT_CASES, STAGED_FEED
from casemart.sources.database import Database, embedded_database
from casemart.sources.store import Batch
from casemart.sources.warehouse import open_star
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_df


def staged(spark, country, confirmed):
    return make_df(
        spark,
        STAGED_FEED.ddl,
        [(date(2020, 6, 1), "", country, confirmed, 0.0, 0.0, 0)],
    )


def test_fill_recovers_from_duplicates_caused_by_task_retries(
    spark, odd_dataset, database, monkeypatch
):
    original_write = Database._write
    duplicate_counts = iter([3, 1, 0])

    def write_with_duplicates(self, table, df, mode):
        duplicates_df = df.limit(next(duplicate_counts) if mode == "append" else 0)
        original_write(self, table, df.union(duplicates_df), mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    locations_df = open_star(spark, odd_dataset).locations
    database.fill(DIM_LOCATION, locations_df)
    assert_same_rows(database.read(spark, DIM_LOCATION), rows_of(locations_df))


def test_named_batch_load_is_idempotent(spark, database):
    assert load_staging(spark, staged(spark, "Alpha", 1.0), database, Batch("monday"))
    assert not load_staging(
        spark, staged(spark, "Alpha", 1.0), database, Batch("monday")
    )
    assert database.count(spark, FACT_CASES) == 1


def test_load_into_existing_table_is_atomic(spark, database):
    database = replace(database, table_names={"fact_cases": "daily_cases"})
    database.execute(
        spark,
        [
            "CREATE TABLE daily_cases (id INT GENERATED ALWAYS AS IDENTITY, date_id INT,"
            " location_id INT, confirmed INT CHECK (confirmed >= 0), deaths INT, recovered INT,"
            " suspected INT)"
        ],
    )
    load_staging(spark, staged(spark, "Alpha", 5.0), database)
    with pytest.raises(DatabaseError, match="refused"):
        load_staging(spark, staged(spark, "Beta", -1.0), database)

    star = open_star(spark, database)
    assert rows_of(star.locations) == [(1, "", "Alpha")]
    assert rows_of(star.facts) == [(1, 1, 5, 0, 0, 0)]
    assert rows_of(
        run_sql(spark, database, "SELECT sum(confirmed) FROM daily_cases")
    ) == [(5,)]


def test_reads_session_config_and_omits_credentials_from_repr(spark, configure):
    assert Database.from_session(spark) is None
    # Dummy credentials.
    settings = {
        "url": "jdbc:example:db",
        "password": "made-up",
        "table.fact_cases": "daily_cases",
    }
    for key, value in settings.items():
        configure(f"spark.casemart.jdbc.{key}", value)
    database = Database.from_session(spark)
    assert (database.url, database.options) == (
        "jdbc:example:db",
        {"password": "made-up"},
    )
    assert database.name_of(FACT_CASES) == "daily_cases"
    assert "made-up" not in repr(database)


def test_embedded_database_is_dropped_on_context_exit(spark):
    with embedded_database(spark) as database:
        database.create(spark, DIM_LOCATION)
    with pytest.raises(DatabaseError, match="does not exist"):
        database.count(spark, DIM_LOCATION)
