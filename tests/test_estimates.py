"""Tests for approximate and model jobs, using error bounds, brute force and holdout accuracy."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.operators.cleaning import get_valid_reports
from casemart.operators.star import Star
from casemart.plans.loading.loader import run_etl
from casemart.plans.models import forecasts, shapes, surges
from casemart.plans.quality import profiling
from casemart.schemas import COUNT_COLUMNS
from casemart.sources.feeds import read_feed
from casemart.sources.warehouse import copy_warehouse, open_star
from tests.comparison import assert_same_rows, query, rows_of
from tests.datasets import make_star

WEEK = timedelta(7)


def get_confirmed_series(dataset: str, unit: str) -> dict[int, dict[date, float]]:
    """Return confirmed cases per location by ``day`` or ``week``, in chronological order."""
    _, rows = query(
        dataset,
        f"SELECT location_id, date_trunc('{unit}', full_date)::DATE, sum(confirmed)"
        " FROM fact_cases JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY ALL",
    )
    series = defaultdict(dict)
    for location, period, cases in rows:
        series[location][period] = cases
    return series


def get_max_date(dataset: str) -> date:
    return query(dataset, "SELECT max(full_date) FROM dim_date")[1][0][0]


def triple_counts_after(star: Star, cutoff: date) -> Star:
    later_date_ids = [
        row.date_id for row in star.dates.collect() if row.full_date > cutoff
    ]
    factor = F.when(F.col("date_id").isin(later_date_ids), 3).otherwise(1)
    facts_df = star.facts.withColumn("confirmed", factor * F.col("confirmed"))
    return Star.of(star.locations, star.dates, facts_df)


@pytest.mark.parametrize(
    "job",
    [
        profiling.approx_reporting_locations,
        profiling.approx_count_quantiles,
        profiling.audit_sample,
        shapes.epidemic_phases,
        shapes.curve_clusters,
        forecasts.forecast_backtest,
        forecasts.forecast_feed,
        surges.surge_risk,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dataset, job):
    assert job(spark, empty_dataset).collect() == []


def test_approx_location_count_is_exact_at_low_cardinality(spark, odd_dataset):
    provinces = defaultdict(set)
    for row in (
        get_valid_reports(read_feed(spark, odd_dataset))
        .where("confirmed > 0")
        .collect()
    ):
        for period in (row.full_date.isoformat()[:7], "all"):
            provinces[row.country_region, period].add(row.province_state)
    expected = [(*key, len(names)) for key, names in provinces.items()]
    assert_same_rows(profiling.approx_reporting_locations(spark, odd_dataset), expected)


def test_approx_location_count_is_within_tolerance_and_ignores_duplicates(
    spark, folder
):
    feed_df = spark.range(200_000).selectExpr(
        "concat('3/', id % 3 + 1, '/2024') AS observation_date",
        "concat('p', id DIV 2) AS province_state",
        "'Alpha' AS country_region",
        *[f"1d AS {column}" for column in COUNT_COLUMNS],
    )
    first_run_rows = rows_of(
        profiling.approx_reporting_locations(spark, feed_df, folder)
    )
    assert [estimate for *_, estimate in first_run_rows] == pytest.approx(
        [100_000] * 2, rel=0.05
    )
    rerun_df = profiling.approx_reporting_locations(
        spark, feed_df.repartition(3), folder
    )
    assert_same_rows(rerun_df, first_run_rows)


@pytest.mark.parametrize("dataset", ["odd_dataset", "medium_dataset"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, dataset):
    star = open_star(spark, request.getfixturevalue(dataset))
    country_groups = (
        star.with_locations(star.facts).toPandas().groupby("country_region")
    )
    estimates = profiling.approx_count_quantiles(spark, star).collect()
    assert len(estimates) == 3 * len(country_groups)
    for row in estimates:
        values = country_groups.get_group(row.country_region)[row.measure].to_numpy()
        assert row.fact_rows == len(values)
        for name, probability in profiling.QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= probability + 0.005
            assert np.mean(values <= row[name]) >= probability - 0.005


def test_audit_sample_is_stratified_weighted_and_unbiased(spark, medium_dataset):
    ids_by_country = defaultdict(list)
    reports_df = get_valid_reports(read_feed(spark, medium_dataset)).orderBy("row_id")
    for country, row_id in rows_of(reports_df, "country_region", "row_id"):
        ids_by_country[country].append(row_id)
    sample = profiling.audit_sample(spark, medium_dataset).collect()

    sample_sizes = Counter(row.country_region for row in set(sample))
    assert sample_sizes == {
        country: min(50, len(ids)) for country, ids in ids_by_country.items()
    }
    in_first_half = []
    for row in sample:
        population = ids_by_country[row.country_region]
        assert row.weight == len(population) / sample_sizes[row.country_region]
        if len(population) >= 200:
            in_first_half.append(population.index(row.row_id) < len(population) / 2)
    assert abs(np.mean(in_first_half) - 0.5) < 0.01 + 2 / math.sqrt(len(in_first_half))


def test_audit_sample_depends_on_seed_not_partitioning(spark, odd_dataset):
    feed_df = read_feed(spark, odd_dataset)

    def sample_ids(df, seed):
        return set(
            rows_of(profiling.audit_sample(spark, df, size=5, seed=seed), "row_id")
        )

    assert (
        sample_ids(feed_df, 1)
        == sample_ids(feed_df.repartition(5), 1)
        != sample_ids(feed_df, 2)
    )


def test_phases_cover_all_weeks_and_minimize_squared_error(spark, odd_dataset):
    def compute_sse(values, splits):
        return sum(segment.var() * len(segment) for segment in np.split(values, splits))

    phases_by_location = defaultdict(list)
    for row in shapes.epidemic_phases(spark, odd_dataset).orderBy("phase_no").collect():
        phases_by_location[row.location_id].append(row)
    series = get_confirmed_series(odd_dataset, "week")
    assert phases_by_location.keys() == series.keys()

    for location, cases in series.items():
        weeks = [
            min(cases) + step * WEEK
            for step in range((max(cases) - min(cases)) // WEEK + 1)
        ]
        values, phases = (
            np.array([cases.get(week, 0) for week in weeks]),
            phases_by_location[location],
        )
        splits = [weeks.index(phase.first_week) for phase in phases[1:]]
        assert [phase.phase_no for phase in phases] == [1, 2, 3, 4][: len(weeks)]
        assert phases[0].first_week == weeks[0]
        assert [phase.last_week for phase in phases] == [
            weeks[split - 1] for split in [*splits, 0]
        ]
        means = [segment.mean() for segment in np.split(values, splits)]
        assert [phase.mean_weekly for phase in phases] == pytest.approx(means)
        candidate_splits = itertools.combinations(range(1, len(weeks)), len(splits))
        min_sse = min(compute_sse(values, candidate) for candidate in candidate_splits)
        assert compute_sse(values, splits) == pytest.approx(min_sse)
        assert all(phase.total_error == pytest.approx(min_sse) for phase in phases)


@pytest.mark.parametrize("dataset", ["odd_dataset", "medium_dataset"])
def test_clusters_have_low_inertia_and_centroids_are_saved(
    spark, request, folder, dataset
):
    dataset = request.getfixturevalue(dataset)
    labels = shapes.curve_clusters(spark, dataset, folder).toPandas()
    centroids = spark.read.parquet(folder).toPandas()
    centroids = centroids.pivot(
        index="cluster_no", columns="week_start", values="mean_share"
    )

    curves = {
        location: np.array([max(cases.get(week, 0), 0) for week in centroids.columns])
        for location, cases in get_confirmed_series(dataset, "week").items()
    }
    totals = {
        location: curve.sum()
        for location, curve in curves.items()
        if curve.sum() >= 1000
    }
    assert dict(zip(labels.location_id, labels.total_confirmed, strict=True)) == totals
    points = np.array(
        [curves[location] / totals[location] for location in labels.location_id]
    )
    means = np.array(
        [points[labels.cluster_no == label].mean(axis=0) for label in centroids.index]
    )
    assert set(centroids.index) <= set(range(1, 9)) and np.allclose(centroids, means)

    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assigned_distances = distances[
        range(len(points)), centroids.index.get_indexer(labels.cluster_no)
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_backtest_covers_all_holdout_days_for_locations_with_enough_history(
    spark, odd_dataset
):
    cutoff = get_max_date(odd_dataset) - 2 * WEEK
    expected = []
    for location, cases in get_confirmed_series(odd_dataset, "day").items():
        history = [value for day, value in cases.items() if day <= cutoff]
        if len(history) >= 28:
            holdout = [(day, value) for day, value in cases.items() if day > cutoff]
            expected += [(location, *pair, sum(history[-7:]) / 7) for pair in holdout]
    backtest_df = forecasts.forecast_backtest(spark, odd_dataset)
    assert_same_rows(backtest_df.drop("predicted"), expected)
    assert all(0 <= row.predicted < math.inf for row in backtest_df.collect())


def test_forecasts_beat_baseline_without_data_leakage(spark, medium_dataset):
    star = open_star(spark, medium_dataset)
    backtest_df = forecasts.forecast_backtest(spark, star)
    errors = forecasts.sum_absolute_errors(backtest_df)
    assert errors.predicted < 0.75 * errors.baseline

    perturbed_star = triple_counts_after(star, get_max_date(medium_dataset) - 2 * WEEK)
    perturbed_df = forecasts.forecast_backtest(spark, perturbed_star)
    assert_same_rows(perturbed_df.drop("actual"), rows_of(backtest_df.drop("actual")))


def test_forecast_feed_follows_reporting_cadence_per_location(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(84)]
    locations = [(1, "Daily", "Alpha"), (2, "Weekly", "Alpha"), (3, "Stopped", "")]
    schedules = {1: range(84), 2: range(0, 84, 7), 3: range(40)}
    facts = [
        (key, day, 700.0, 7.0, 70.0, 0)
        for key, date_ids in schedules.items()
        for day in date_ids
    ]
    feed_df = forecasts.forecast_feed(spark, make_star(spark, locations, days, facts))
    assert_same_rows(
        feed_df.groupBy("province_state", "country_region").sum(*COUNT_COLUMNS),
        [
            ("Daily", "Alpha", 9800, 98, 980),
            ("Weekly", "Alpha", 1400, 14, 140),
            ("Stopped", "", 0, 0, 0),
        ],
    )


def test_loader_accepts_forecast_feed(spark, small_dataset, folder):
    feed_df = forecasts.forecast_feed(spark, small_dataset, folder)
    before = open_star(spark, small_dataset)
    warehouse = copy_warehouse(spark, small_dataset)
    etl_result = run_etl(spark, folder, None, warehouse)
    after = open_star(spark, warehouse)

    assert (
        etl_result.valid_rows
        == feed_df.count()
        == 14 * before.location_totals().count()
    )
    assert_same_rows(after.locations, rows_of(before.locations))
    new_days = [
        (get_max_date(small_dataset) + timedelta(offset),) for offset in range(1, 15)
    ]
    assert_same_rows(after.dates.subtract(before.dates).select("full_date"), new_days)


def test_surge_risk_scores_holdout_weeks_meeting_case_threshold(spark, odd_dataset):
    max_date = get_max_date(odd_dataset)
    holdout_weeks = [
        max_date - timedelta(max_date.weekday()) - lag * WEEK for lag in range(1, 5)
    ]
    expected = [
        (location, week, cases[week], cases.get(week + WEEK, 0) > 1.25 * cases[week])
        for location, cases in get_confirmed_series(odd_dataset, "week").items()
        for week in holdout_weeks
        if cases.get(week, 0) >= 100
    ]
    scored_df = surges.surge_risk(spark, odd_dataset)
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_surge_risk_meets_auc_threshold_without_data_leakage(spark, medium_dataset):
    star = open_star(spark, medium_dataset)
    scored_df = surges.surge_risk(spark, star)
    pdf = scored_df.toPandas()
    pairwise_diffs = (
        pdf.risk[pdf.surged].to_numpy()[:, None] - pdf.risk[~pdf.surged].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc > 0.8
    assert surges.area_under_curve(scored_df) == pytest.approx(auc)

    first_week = pdf.week_start.min()
    perturbed_df = surges.surge_risk(
        spark, triple_counts_after(star, first_week + timedelta(6))
    )
    is_first = F.col("week_start") == first_week
    assert_same_rows(
        perturbed_df.where(is_first).drop("surged"),
        rows_of(scored_df.where(is_first).drop("surged")),
    )
