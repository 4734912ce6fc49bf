"""Tests for trends, models and alias groups using synthetic inputs with known results."""

import itertools
import math
import random
from datetime import date, timedelta

import pytest

from casemart.plans.models import delays, growth, imputation, shapes
from casemart.plans.quality.spellings import location_alias_groups
from casemart.plans.trends import locations
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_star

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def build_single_country_star(
    spark, *location_series: dict[int, float], days: int, deaths=lambda offset: 0.0
):
    """Build a star with one location per series (IDs from 1) and ``days`` dates from ``MONDAY``."""
    members = [
        (key, f"Province {key}", "Alpha") for key in range(1, len(location_series) + 1)
    ]
    facts = [
        (key, offset, float(cases), deaths(offset), 0.0, 0)
        for key, series in enumerate(location_series, start=1)
        for offset, cases in series.items()
    ]
    return make_star(spark, members, [day(offset) for offset in range(days)], facts)


def test_detects_closed_and_open_reporting_gaps(spark):
    star = build_single_country_star(spark, {1: 0, 2: 5, 6: -1}, {9: 1}, days=10)
    expected = [(1, day(3), day(5), 3, False), (1, day(7), day(9), 3, True)]
    assert_same_rows(locations.reporting_gaps(spark, star), expected)


def test_milestone_is_retained_when_total_drops_below_threshold(spark):
    star = build_single_country_star(
        spark, {0: 0, 1: 30_000, 2: 20_000, 4: 30_000, 5: -70_000}, {0: -1}, days=6
    )
    assert_same_rows(
        locations.location_milestones(spark, star),
        [(1, day(1), day(1), 30_000, day(4), 3), (2, None, day(0), -1, None, None)],
    )


def test_outlier_requires_large_deviation_and_enough_observations(spark):
    constant = dict.fromkeys(range(15), 10)
    sparse = {offset: 10 for offset in range(0, 15, 3)}
    star = build_single_country_star(
        spark, constant | {7: 17}, constant | {7: 16}, sparse | {6: 900}, days=15
    )
    assert rows_of(locations.count_outliers(spark, star)) == [(1, day(7), 17, 10, 0)]


def test_exponential_growth_is_recovered_at_any_scale(spark):
    def make_doubling_series(scale):
        return {offset: scale * 2 ** (offset / 7) for offset in range(0, 36, 2)}

    star = build_single_country_star(
        spark, make_doubling_series(1), make_doubling_series(500), days=36
    )
    growth_factor = 2 ** (1 / 7)
    expected = [(1, 14, growth_factor, 32, 7), (2, 14, growth_factor, 16_000, 7)]
    assert_same_rows(growth.growth_rate_fit(spark, star), expected)


def test_smoothing_extrapolates_over_missing_days(spark):
    star = build_single_country_star(spark, {0: 100, 1: 132, 4: 111}, days=5)
    assert rows_of(growth.smooth_level_trend(spark, star)) == [(1, day(4), 3, 111, 1)]


def test_lag_model_recovers_known_lag_and_fatality_rate(spark):
    cases = {offset: 1000 + 900 * math.sin(offset / 6) for offset in range(70)}

    def compute_lagged_deaths(offset):
        return (
            0.02 * sum(cases.get(offset - 9 + shift, 0) for shift in range(-3, 4)) / 7
        )

    star = build_single_country_star(
        spark, cases, days=70, deaths=compute_lagged_deaths
    )
    assert_same_rows(delays.deaths_lag_model(spark, star), [("Alpha", 46, 9, 2.0)])


def test_lag_model_breaks_ties_by_shortest_lag(spark):
    cases = {offset: 1.1**offset for offset in range(50)}
    star = build_single_country_star(
        spark, cases, days=50, deaths=lambda offset: float(offset % 5)
    )
    # Shifting an exponential series only rescales it, so every lag fits equally well.
    assert delays.deaths_lag_model(spark, star).first().lag_days == 3


def test_missing_day_is_imputed_from_country_series(spark):
    series = {offset: 10 + offset**2 for offset in range(12) if offset != 8}
    tripled_series = {
        offset: 3 * cases for offset, cases in series.items() if offset not in (0, 5)
    }
    star = build_single_country_star(spark, series, tripled_series, days=12)
    estimates_df = imputation.estimate_missing_days(spark, star)
    assert rows_of(estimates_df) == [(2, day(5), pytest.approx(105))]


def test_detects_known_epidemic_phases(spark):
    weekly_cases = [50, 50, 0, 0, 0, 900, 20, 20]
    series = {7 * week + 3: cases for week, cases in enumerate(weekly_cases) if cases}
    phases_df = shapes.epidemic_phases(
        spark, build_single_country_star(spark, series, days=56)
    )
    assert_same_rows(
        phases_df.drop("location_id"),
        [
            (1, day(0), day(7), 50, 0),
            (2, day(14), day(28), 0, 0),
            (3, day(35), day(35), 900, 0),
            (4, day(42), day(49), 20, 0),
        ],
    )


def test_alias_groups_match_brute_force_pairwise_comparison(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        if a and b and a[0] == b[0]:
            return is_within_one_edit(a[1:], b[1:])
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    rng = random.Random(5)
    alphabet = "abcAB é\N{MATHEMATICAL BOLD CAPITAL A}"
    provinces = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(400)]
    raw_locations = sorted(
        {(province, rng.choice(["X", " x", "Y"])) for province in provinces}
    )
    normalized = [
        tuple(name.lower().strip(" ") for name in location)
        for location in raw_locations
    ]

    groups = {key: {key} for key in range(len(raw_locations))}
    for a, b in itertools.combinations(groups, 2):
        if normalized[a][1] == normalized[b][1] and is_within_one_edit(
            normalized[a][0], normalized[b][0]
        ):
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))

    star = make_star(
        spark, [(key, *location) for key, location in enumerate(raw_locations)], [], []
    )
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert_same_rows(location_alias_groups(spark, star), expected)
