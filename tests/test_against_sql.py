"""Test that every job with a reference SQL statement matches that statement's output."""

import pytest

from casemart import catalog, plain_sql
from tests.comparison import assert_matches_sql

JOBS = catalog.jobs()
STATEMENTS = plain_sql.load_statements()
NON_STEP_JOBS = [name for name in STATEMENTS if ".steps." not in JOBS[name].__module__]


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_case_rows(spark, odd_dataset, name):
    assert_matches_sql(JOBS[name](spark, odd_dataset), odd_dataset, STATEMENTS[name])


@pytest.mark.parametrize("name", NON_STEP_JOBS)
def test_sample_data_without_broadcasts(spark, small_dataset, no_broadcast, name):
    assert_matches_sql(
        JOBS[name](spark, small_dataset), small_dataset, STATEMENTS[name]
    )


@pytest.mark.parametrize("name", NON_STEP_JOBS)
def test_empty_tables(spark, empty_dataset, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dataset), empty_dataset, STATEMENTS[name]
    )
