"""Tests for load guarantees: stable surrogate keys, atomicity and idempotency."""

import math
import shutil
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemart.errors import CasemartError, OutputError
from casemart.operators.cleaning import get_valid_reports
from casemart.operators.dimensions import DATES, LOCATIONS
from casemart.plans.loading import loader
from casemart.plans.loading.batches import load_in_batches, summarize_warehouse
from casemart.plans.loading.end_to_end import feed_to_reports
from casemart.plans.loading.members import upsert_dimension
from casemart.plans.loading.restatement import restate
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.plans.quality.spellings import LOCATION_ID_MAP, merge_location_spellings
from casemart.plans.trends.cumulative import (
    load_cumulative_feed,
    upsert_cumulative_reports,
)
from casemart.schemas import CUMULATIVE_FEED, REPORT_COLUMNS, STAGED_FEED, STAR_TABLES
from casemart.scratch import new_folder
from casemart.sources.feeds import STAGING_HEADERS, read_feed
from casemart.sources.store import Batch, Snapshot
from casemart.sources.tables import read_table
from casemart.sources.warehouse import compact_warehouse, copy_warehouse, open_star
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_df

JUNE_1 = date(2020, 6, 1)

staged_rows = st.tuples(
    st.dates(date(2020, 1, 1), date(2020, 1, 9)),
    st.sampled_from(["North", "north", "Unknown"]),
    st.sampled_from(["Alpha", "Alpha ", "", None]),
    *[st.integers(-9, 9).map(float)] * 3,
    st.just(0),
)


def collect_star_tables(spark, warehouse) -> list[list[tuple]]:
    star = open_star(spark, warehouse)
    return [sorted(rows_of(star.read(table))) for table in STAR_TABLES]


def staged(spark, *countries, confirmed=1.0):
    rows = [(JUNE_1, "North", country, confirmed, 0.0, 0.0, 0) for country in countries]
    return make_df(spark, STAGED_FEED.ddl, rows)


@given(
    st.lists(staged_rows, max_size=30), st.lists(staged_rows, min_size=5, max_size=30)
)
def test_incremental_load_preserves_rows_and_surrogate_keys(
    spark, first_batch, second_batch
):
    warehouse = new_folder(spark, "test")
    loader.load_staging(spark, make_df(spark, STAGED_FEED.ddl, first_batch), warehouse)
    old_locations, old_dates, _ = collect_star_tables(spark, warehouse)
    loader.load_staging(spark, make_df(spark, STAGED_FEED.ddl, second_batch), warehouse)
    locations, dates, _ = collect_star_tables(spark, warehouse)

    for old_members, members in ((old_locations, locations), (old_dates, dates)):
        assert members[: len(old_members)] == old_members
        assert [member[0] for member in members] == list(range(1, len(members) + 1))
        assert len({member[1:] for member in members}) == len(members)
    expected = [
        (*row[:2], row[2] or "", *row[3:6]) for row in first_batch + second_batch
    ]
    assert_same_rows(
        open_star(spark, warehouse).flat_facts().select(*REPORT_COLUMNS), expected
    )


def test_surrogate_keys_are_independent_of_feed_partitioning(
    spark, odd_dataset, tmp_path
):
    for num_partitions in (1, 7):
        feed_df = read_feed(spark, odd_dataset).repartition(num_partitions)
        loader.run_etl(spark, feed_df, None, f"{tmp_path}/{num_partitions}")
    assert collect_star_tables(spark, f"{tmp_path}/1") == collect_star_tables(
        spark, f"{tmp_path}/7"
    )


def test_loading_twice_duplicates_facts_and_fails_reconciliation(spark, tmp_path):
    staged_df = staged(spark, "Alpha", None)
    warehouse = str(tmp_path)
    for _ in range(2):
        loader.load_staging(spark, staged_df, warehouse)
    assert rows_of(summarize_warehouse(open_star(spark, warehouse))) == [
        (2, 1, 4, 4, 0, 0)
    ]
    assert rows_of(reconcile_totals(spark, warehouse, staged_df)) == [(2, 4, -2, False)]


def test_multiple_loads_reconcile_with_staging(
    spark, odd_dataset, small_dataset, tmp_path
):
    warehouse = f"{tmp_path}/warehouse"
    for name, feed in [("monday", odd_dataset), ("tuesday", small_dataset)]:
        loader.run_etl(spark, feed, f"{tmp_path}/staging/{name}", warehouse)
    assert reconcile_totals(spark, warehouse, f"{tmp_path}/staging/*").first().is_match


def test_named_batch_load_is_idempotent(spark, tmp_path):
    staged_df = staged(spark, "Alpha")
    warehouse = str(tmp_path)
    assert loader.load_staging(spark, staged_df, warehouse, Batch("monday"))
    assert not loader.load_staging(spark, staged_df, warehouse, Batch("monday"))
    assert open_star(spark, warehouse).facts.count() == 1


def test_warehouse_copies_preserve_batch_history(spark, tmp_path):
    staged_df = staged(spark, "Alpha")
    source = f"{tmp_path}/source"
    merged = f"{tmp_path}/merged"
    loader.load_staging(spark, staged_df, source, Batch("monday"))
    merge_location_spellings(spark, source, merged)
    for warehouse_copy in (merged, copy_warehouse(spark, source)):
        assert not loader.load_staging(
            spark, staged_df, warehouse_copy, Batch("monday")
        )


def test_batch_load_fails_on_null_received_at(spark, odd_dataset, folder):
    feed_df = read_feed(spark, odd_dataset).withColumn("received_at", F.lit(None))
    with pytest.raises(PySparkException, match="Unreadable received_at"):
        load_in_batches(spark, feed_df, "feed", folder)


@pytest.mark.parametrize(
    ("confirmed", "is_match"), [(1.5, True), (2.0, False), (0.0, False)]
)
def test_totals_match_only_if_difference_is_below_one(
    spark, tmp_path, confirmed, is_match
):
    loader.load_staging(spark, staged(spark, "Alpha"), str(tmp_path))
    result_df = reconcile_totals(
        spark, str(tmp_path), staged(spark, "Alpha", confirmed=confirmed)
    )
    assert result_df.first().is_match is is_match


# These CSV lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        "2020-06-31,North,Beta,1,0,0,0",
        "2020-06-02,North,Beta,1,abc,0,0",
        "2020-06-02,North,Beta,1",
    ],
)
def test_malformed_staged_row_fails_load_and_leaves_warehouse_unchanged(
    spark, tmp_path, line
):
    warehouse = f"{tmp_path}/warehouse"
    loader.load_staging(spark, staged(spark, "Alpha"), warehouse)
    before = collect_star_tables(spark, warehouse)
    header = ",".join(STAGING_HEADERS.values())
    (tmp_path / "staging.csv").write_text(
        f"{header}\n2020-06-03,South,Beta,1,0,0,0\n{line}\n"
    )
    with pytest.raises(PySparkException, match="Unreadable"):
        loader.load_staging(spark, f"{tmp_path}/staging.csv", warehouse)
    assert collect_star_tables(spark, warehouse) == before


@pytest.mark.parametrize("confirmed", [None, math.nan])
def test_load_fails_on_null_or_nan_staged_count(spark, folder, confirmed):
    with pytest.raises(PySparkException, match="Unreadable confirmed"):
        loader.load_staging(spark, staged(spark, "Alpha", confirmed=confirmed), folder)


def test_failed_batch_load_resumes_on_rerun(spark, odd_dataset, tmp_path, monkeypatch):
    warehouse = str(tmp_path)
    build_facts = loader.build_facts

    def fail_on_second_batch(*args):
        if Snapshot(spark, warehouse).version:
            raise ConnectionError
        return build_facts(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loader, "build_facts", fail_on_second_batch)
        load_in_batches(spark, odd_dataset, "feed", warehouse)
    locations, dates, facts = collect_star_tables(spark, warehouse)
    assert {key for key, *_ in locations} == {fact[0] for fact in facts}
    assert {key for key, *_ in dates} == {fact[1] for fact in facts}

    resumed_batches = load_in_batches(spark, odd_dataset, "feed", warehouse)
    assert [batch.source for batch in resumed_batches] == [
        "feed/2024-03",
        "feed/2024-04",
    ]
    assert load_in_batches(spark, odd_dataset, "feed", warehouse) == []
    assert collect_star_tables(spark, warehouse)[0][: len(locations)] == locations
    expected = rows_of(
        get_valid_reports(read_feed(spark, odd_dataset)), *REPORT_COLUMNS
    )
    assert_same_rows(
        open_star(spark, warehouse).flat_facts().select(*REPORT_COLUMNS), expected
    )


def test_unversioned_tables_can_be_loaded_in_place(spark, odd_dataset, tmp_path):
    warehouse = str(shutil.copytree(odd_dataset, tmp_path / "warehouse"))
    loader.load_staging(spark, staged(spark, "Alpha"), warehouse)
    for before, after in zip(
        collect_star_tables(spark, odd_dataset),
        collect_star_tables(spark, warehouse),
        strict=True,
    ):
        assert after[:-1] == before


def test_loading_copy_of_copy_leaves_both_sources_unchanged(spark, odd_dataset):
    files_before = sorted(Path(odd_dataset).rglob("*"))
    first_copy = copy_warehouse(spark, odd_dataset)
    second_copy = copy_warehouse(spark, first_copy)
    restate(spark, odd_dataset, second_copy)
    assert (
        collect_star_tables(spark, first_copy)
        == collect_star_tables(spark, odd_dataset)
        != collect_star_tables(spark, second_copy)
    )
    assert sorted(Path(odd_dataset).rglob("*")) == files_before


def test_initial_load_rejects_populated_warehouse(spark, odd_dataset):
    with pytest.raises(OutputError, match="already holds a warehouse"):
        loader.etl_initial_load(
            spark, odd_dataset, warehouse=copy_warehouse(spark, odd_dataset)
        )


def test_restatement_is_idempotent(spark, odd_dataset):
    warehouse = copy_warehouse(spark, odd_dataset)
    restate(spark, odd_dataset, warehouse)
    after_first_run = collect_star_tables(spark, warehouse)
    restate(spark, odd_dataset, warehouse)
    assert collect_star_tables(spark, warehouse) == after_first_run


def test_restating_one_row_rewrites_only_its_date_partition(spark, small_dataset):
    warehouse = copy_warehouse(spark, small_dataset)
    loader.load_staging(spark, small_dataset, warehouse)
    star_before = open_star(spark, warehouse)
    restated_df = (
        star_before.flat_facts()
        .withColumnRenamed("full_date", "observation_date")
        .limit(1)
        .cache()
    )
    restate(spark, restated_df, warehouse)

    facts_after_df = open_star(spark, warehouse).facts
    assert set(facts_after_df.inputFiles()) > set(star_before.facts.inputFiles())
    written_df = spark.read.parquet(
        *set(facts_after_df.inputFiles()) - set(star_before.facts.inputFiles())
    )
    assert {row.date_id // 32 for row in written_df.collect()} == {
        restated_df.first().date_id // 32
    }
    assert (
        facts_after_df.count()
        == star_before.facts.join(
            restated_df, ["location_id", "date_id"], "anti"
        ).count()
        + 1
    )


def test_late_arriving_rows_with_lower_ids_are_applied(spark, odd_dataset, tmp_path):
    feed_df = read_feed(spark, odd_dataset)
    cumulative_df = read_table(spark, odd_dataset, CUMULATIVE_FEED)
    for condition in ("day(received_at) < 12", "true"):
        load_in_batches(
            spark, feed_df.where(condition), "feed", f"{tmp_path}/warehouse"
        )
        current_df = upsert_cumulative_reports(
            spark, cumulative_df.where(condition), f"{tmp_path}/current"
        )
    loaded_df = open_star(spark, f"{tmp_path}/warehouse").flat_facts()
    assert_same_rows(
        loaded_df.select(*REPORT_COLUMNS),
        rows_of(get_valid_reports(feed_df), *REPORT_COLUMNS),
    )
    assert_same_rows(
        current_df, rows_of(upsert_cumulative_reports(spark, cumulative_df))
    )
    warehouse_copy = copy_warehouse(spark, f"{tmp_path}/warehouse")
    assert load_in_batches(spark, feed_df, "feed", warehouse_copy) == []


@pytest.mark.parametrize(
    "dimension", [LOCATIONS, DATES], ids=lambda dimension: dimension.key
)
def test_dimension_upsert_is_idempotent(spark, odd_dataset, dimension):
    warehouse = copy_warehouse(spark, odd_dataset)
    first_df = upsert_dimension(spark, odd_dataset, warehouse, dimension)
    second_df = upsert_dimension(spark, odd_dataset, warehouse, dimension)
    assert_same_rows(
        second_df, [(*member, False) for member in rows_of(first_df.drop("is_new"))]
    )


def test_compaction_preserves_rows(spark, tmp_path):
    warehouse = str(tmp_path)
    for country in ("Alpha", "Beta"):
        loader.load_staging(spark, staged(spark, country), warehouse)
    before = collect_star_tables(spark, warehouse)
    unused_folders = compact_warehouse(spark, warehouse)
    [compacted_file] = open_star(spark, warehouse).facts.inputFiles()
    assert len(unused_folders) == 6
    assert Path(compacted_file).parents[1].name not in [
        Path(folder).name for folder in unused_folders
    ]
    assert collect_star_tables(spark, warehouse) == before


def test_merging_spellings_preserves_facts_and_is_idempotent(
    spark, odd_dataset, tmp_path
):
    merge_location_spellings(spark, odd_dataset, f"{tmp_path}/once")
    merge_location_spellings(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    old_locations, _, old_facts = collect_star_tables(spark, odd_dataset)
    locations, _, facts = after_first_run = collect_star_tables(
        spark, f"{tmp_path}/once"
    )
    id_map = dict(rows_of(Snapshot(spark, f"{tmp_path}/once").read(LOCATION_ID_MAP)))

    assert set(locations) < set(old_locations)
    assert facts == sorted((id_map.get(key, key), *rest) for key, *rest in old_facts)
    assert collect_star_tables(spark, f"{tmp_path}/twice") == after_first_run


def test_cumulative_upsert_is_order_independent_and_idempotent(
    spark, odd_dataset, tmp_path
):
    feed_df = read_table(spark, odd_dataset, CUMULATIVE_FEED)
    late_df = feed_df.where("month(received_at) > 3")
    early_df = feed_df.where("month(received_at) <= 3")
    for name, batch_df in [("late", late_df), ("early", early_df), ("late", late_df)]:
        current_df = upsert_cumulative_reports(
            spark, batch_df, str(tmp_path), feed_name=name
        )
    assert_same_rows(current_df, rows_of(upsert_cumulative_reports(spark, odd_dataset)))


def test_reloading_cumulative_feed_with_new_rows_matches_full_load(
    spark, odd_dataset, tmp_path
):
    feed_df = read_table(spark, odd_dataset, CUMULATIVE_FEED)
    load_cumulative_feed(spark, feed_df.where("month(received_at) = 3"), str(tmp_path))
    reloaded_df = load_cumulative_feed(spark, feed_df, str(tmp_path))
    assert_same_rows(reloaded_df, rows_of(load_cumulative_feed(spark, feed_df)))


def test_reports_are_not_published_when_reconciliation_fails(
    spark, odd_dataset, tmp_path, monkeypatch
):
    build_facts = loader.build_facts
    monkeypatch.setattr(
        loader, "build_facts", lambda *args: build_facts(*args).limit(1)
    )
    with pytest.raises(CasemartError, match="but the warehouse holds"):
        feed_to_reports(spark, odd_dataset, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"staging", "warehouse"}
