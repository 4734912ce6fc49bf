"""Tests for recomputation and per-task memory use during loads. All feeds are synthetic."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemart.operators import dimensions, grouping, joins
from casemart.operators.star import Star
from casemart.plans.loading import end_to_end, loader, restatement
from casemart.plans.reports.dashboards import batch_reports
from casemart.schemas import DIM_LOCATION, TOTAL_COLUMNS
from casemart.sources import store
from casemart.sources.warehouse import open_star
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_date_member, make_df, make_star, write

FEED_SCHEMA = (
    "row_id bigint, observation_date string, province_state string, country_region string, "
    "confirmed double, deaths double, recovered double"
)
# Covers missing names and counts, a duplicate row, an embedded newline, a null ID and a null date.
EDGE_CASE_ROWS = [
    (1, "6/2/2020", None, None, None, 1.0, float("nan")),
    (2, "2020-06-01", "two\nlines", "Alpha", 5.0, 0.0, 2.0),
    (2, "2020-06-01", "two\nlines", "Alpha", 5.0, 0.0, 2.0),
    (None, "2020-06-01", "NA", "", 7.0, 0.0, 0.0),
    (4, None, "North", "Beta", 9.0, 9.0, 9.0),
]


def with_row_counter(df, accumulator):
    """Return ``df`` instrumented to increment ``accumulator`` each time a row is computed."""
    increment_udf = F.udf(
        lambda: accumulator.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.where(increment_udf())


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def parsed_rows(spark, monkeypatch):
    """Return an accumulator that counts the rows read back from the staging files."""
    accumulator = spark.sparkContext.accumulator(0)
    stage_feed = loader.stage_feed

    def stage_feed_with_counter(*args):
        staged = stage_feed(*args)
        return staged._replace(rows=with_row_counter(staged.rows, accumulator))

    monkeypatch.setattr(loader, "stage_feed", stage_feed_with_counter)
    return accumulator


def test_load_parses_each_staged_row_once_and_preserves_edge_cases(
    spark, folder, parsed_rows
):
    loader.run_etl(spark, make_df(spark, FEED_SCHEMA, EDGE_CASE_ROWS), None, folder)

    star = open_star(spark, folder)
    expected_dates = [(1, date(2020, 6, 2)), (2, date(2020, 6, 1))]
    assert_same_rows(star.dates.select("date_id", "full_date"), expected_dates)
    assert_same_rows(star.locations, [(1, "Unknown", ""), (2, "two\nlines", "Alpha")])
    duplicates = [(2, 2, 5, 0, 2, 0)] * 2
    assert_same_rows(star.facts, [(1, 1, 0, 1, 0, 0), (1, 2, 7, 0, 0, 0), *duplicates])
    assert parsed_rows.value == 4


def test_load_releases_cache_on_success_and_failure(spark, folder):
    feed_df = make_df(spark, FEED_SCHEMA, EDGE_CASE_ROWS)
    cached_before = get_cached_rdd_ids(spark)
    loader.run_etl(spark, feed_df, None, folder)
    with pytest.raises(PySparkException, match="Unreadable deaths"):
        loader.run_etl(
            spark, feed_df.withColumn("deaths", F.lit(float("inf"))), None, folder
        )
    assert get_cached_rdd_ids(spark) <= cached_before


def test_new_members_of_large_dimension_are_computed_once(
    spark, no_broadcast, monkeypatch
):
    accumulator = spark.sparkContext.accumulator(0)
    unseen_keys = dimensions.unseen_keys
    monkeypatch.setattr(
        dimensions,
        "unseen_keys",
        lambda *args: with_row_counter(unseen_keys(*args), accumulator),
    )
    members_df = make_df(spark, DIM_LOCATION.ddl, [(7, "North", "Alpha")])
    incoming_keys_df = make_df(
        spark,
        "province_state string, country_region string, first_seen bigint, count bigint",
        [
            ("North", "Alpha", 1, 1),
            ("East", "", 3, 2),
            ("West", "", 3, 1),
            ("South", "", None, 1),
        ],
    )
    new_members_df = dimensions.build_new_members(
        dimensions.LOCATIONS, members_df, incoming_keys_df
    )
    assert_same_rows(
        new_members_df, [(8, "South", ""), (9, "East", ""), (10, "West", "")]
    )
    assert accumulator.value == 3


@pytest.fixture
def restated_dataset(tmp_path) -> str:
    """Write duplicate facts, some orphaned, and a feed whose new members get the orphaned keys."""
    date_members = [make_date_member(key, date(2020, 6, key)) for key in (1, 2)]
    keys = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (9, 1)]
    facts = [(*key, float(n), 0.0, 0.0, 0) for key in keys for n in range(5000)]
    reports = [(1, "North", "Alpha"), (3, "North", "Alpha"), (4, "North", "Alpha")]
    reports += [(1, None, None), (2, None, None)]
    feed = [
        (n, f"6/{day}/2020", *location, float(n), 1.0, None, None, None)
        for n, (day, *location) in enumerate(reports * 4000)
    ]
    location_members = [(1, "North", "Alpha")]
    return write(
        tmp_path,
        case_feed=feed,
        dim_location=location_members,
        dim_date=date_members,
        fact_cases=facts,
    )


def test_restatement_avoids_sorting_facts_and_includes_orphaned_facts(
    spark, no_broadcast, restated_dataset, monkeypatch
):
    plans, writer_limits = [], []
    materialize = restatement.materialize
    write_by_label = store.write_by_label

    def spy_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    def spy_write_by_label(df, *args):
        plans.append(get_executed_plan(df))
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return write_by_label(df, *args)

    monkeypatch.setattr(restatement, "materialize", spy_materialize)
    monkeypatch.setattr(store, "write_by_label", spy_write_by_label)
    merged_df = restatement.merge_restated_facts(spark, restated_dataset)

    assert_same_rows(
        merged_df.select(
            "country_region", F.day("full_date"), "outcome", "fact_rows", "total_deaths"
        ),
        [
            ("Alpha", 1, "replaced", 4000, 4000),
            ("Alpha", 2, "kept", 5000, 0),
            ("Alpha", 3, "replaced", 4000, 4000),
            ("Alpha", 4, "inserted", 4000, 4000),
            ("", 1, "replaced", 4000, 4000),
            ("", 2, "inserted", 4000, 4000),
            ("", 3, "kept", 5000, 0),
        ],
    )
    key_lookup_plan, rewrite_plan = plans
    assert "ShuffledHashJoin [province_state" in key_lookup_plan
    assert (
        "ShuffledHashJoin [location_id" in rewrite_plan and "Sort" not in rewrite_plan
    )
    assert "ShuffledHashJoin [location_id" in get_executed_plan(merged_df)
    assert writer_limits[0] > 1


def test_pruning_drops_only_keys_that_cannot_match(spark):
    keys_df = make_df(
        spark,
        "a bigint, b bigint",
        [(1, 5), (1, 5), (-3, 0), (3, 1), (1, 6), (None, 1)],
    )
    df = make_df(spark, "a bigint, b bigint", [(2, 1), (1, 5), (None, None)])
    assert_same_rows(joins.prune_keys_above_max(keys_df, df), [(1, 5), (1, 5), (-3, 0)])
    assert joins.prune_keys_above_max(keys_df, df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "keys", "join"),
    [
        (10**9, 10, "BroadcastHashJoin"),
        (10**9, 10**6, "ShuffledHashJoin"),
        (10**9, 10**7, "SortMergeJoin"),
        (10**6, 10**6, "SortMergeJoin"),
    ],
)
def test_hash_join_requires_small_build_side_per_task(
    spark, configure, rows, keys, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    probe_df = spark.range(rows)
    build_df = spark.range(keys)
    assert join in get_executed_plan(
        probe_df.join(joins.with_hash_join_hint(probe_df, build_df), "id")
    )


def test_aggregation_scales_partitions_for_small_groups_and_preaggregates_large_groups(
    spark,
):
    def get_aggregation_plan(num_rows: int, group_size: int) -> str:
        keys_df = spark.range(num_rows).selectExpr(f"id DIV {group_size} AS key")
        return get_executed_plan(
            grouping.aggregate_small_groups(keys_df, keys_df, [F.count("*")])
        )

    for num_rows in (2 * 10**6, 10**7):
        [num_partitions] = re.findall(
            r"Exchange hashpartitioning\(key#\w+, (\d+)\)",
            get_aggregation_plan(num_rows, 1),
        )
        assert num_rows / int(num_partitions) == pytest.approx(
            grouping.GROUPS_PER_TASK, rel=0.2
        )
    assert re.search(r"Exchange.*\n.*partial_count", get_aggregation_plan(10**7, 10))


def test_hot_keys_are_preaggregated_and_null_key_groups_are_preserved(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(grouping, "GROUPS_PER_TASK", 4000)
    df = spark.range(40_000).selectExpr(
        "if(id % 5 = 0, -1, nullif(id DIV 2, 3)) AS a",
        "if(id % 7 = 1, NULL, 0) AS b",
        "id",
    )
    aggregated_df = grouping.aggregate_small_groups(
        df, df.select("a", "b"), [F.sum("id")]
    )
    plan = get_executed_plan(aggregated_df)
    assert "REPARTITION_BY_NUM" in plan and re.search(
        r"Exchange.*\n.*partial_sum", plan
    )
    assert_same_rows(aggregated_df, rows_of(df.groupBy("a", "b").sum("id")))


def test_medium_sized_group_is_not_treated_as_hot_key(spark):
    keys_df = spark.range(10**7).selectExpr("if(id < 1000000, id DIV 1000, id) AS key")
    plan = get_executed_plan(
        grouping.aggregate_small_groups(keys_df, keys_df, [F.count("*")])
    )
    assert "REPARTITION_BY_NUM" in plan and "Union" not in plan


def test_end_to_end_pipeline_reads_staging_and_facts_once(
    spark, tmp_path, parsed_rows, monkeypatch
):
    fact_rows_read = spark.sparkContext.accumulator(0)
    cached_before = get_cached_rdd_ids(spark)

    def open_star_with_counter(*args):
        star = open_star(*args)
        return Star.of(
            star.locations, star.dates, with_row_counter(star.facts, fact_rows_read)
        )

    monkeypatch.setattr(end_to_end, "open_star", open_star_with_counter)
    ranking_df = end_to_end.feed_to_reports(
        spark, make_df(spark, FEED_SCHEMA, EDGE_CASE_ROWS), str(tmp_path)
    )
    assert_same_rows(
        ranking_df.select(
            "country_region", *TOTAL_COLUMNS, "confirmed_position", "is_match"
        ),
        [("Alpha", 10, 0, 4, 1, True), ("", 7, 1, 0, 2, True)],
    )
    assert (parsed_rows.value, fact_rows_read.value) == (4, 4)
    assert get_cached_rdd_ids(spark) <= cached_before

    batch_reports(spark, f"{tmp_path}/warehouse", f"{tmp_path}/expected")
    for report_dir in (tmp_path / "expected").iterdir():
        published_df = spark.read.parquet(f"{tmp_path}/reports/{report_dir.name}")
        assert_same_rows(published_df, rows_of(spark.read.parquet(str(report_dir))))


def test_preaggregated_stars_include_duplicate_and_orphaned_facts(spark):
    keys = [(1, 0), (1, 0), (0, 1), (None, 0), (1, None), (None, None), (9, 9)]
    facts = [(*key, 2.0**n, 1.0, -1.0, 0) for n, key in enumerate(keys)]
    members = [(0, "North", "Alpha"), (1, "North", "Beta"), (1, "South", "Beta")]
    star = make_star(spark, members, [date(2020, 6, 1), date(2020, 6, 2)], facts)
    by_location, by_date = star.summed_by_each("location_id", "date_id")
    assert_same_rows(by_location.country_totals(), rows_of(star.country_totals()))
    assert_same_rows(by_date.date_totals(), rows_of(star.date_totals()))
    assert rows_of(by_date.totals_by(), *TOTAL_COLUMNS) == [(127, 7, -7)]
