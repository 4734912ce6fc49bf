"""End-to-end pipeline tests on a small CSV feed, checked against hand-calculated results."""

from datetime import date
from pathlib import Path

import pytest

from casemart.plans.loading.loader import run_etl
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.plans.reports import charts, countries
from casemart.sources.warehouse import open_star
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import EXAMPLE_FEED, make_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("example")
    (base_dir / "feed.csv").write_text(EXAMPLE_FEED, encoding="utf-8")
    staging_result = run_etl(
        spark, f"{base_dir}/feed.csv", f"{base_dir}/staging", f"{base_dir}/warehouse"
    )
    assert staging_result.valid_rows == 11
    return base_dir


@pytest.fixture
def warehouse(folder) -> str:
    return f"{folder}/warehouse"


def test_surrogate_keys_are_assigned_in_first_seen_order(spark, warehouse):
    star = open_star(spark, warehouse)
    assert star.facts.count() == 11
    assert sorted(rows_of(star.locations)) == [
        (1, "North", "Alpha"),
        (2, "Unknown", "Alpha"),
        (3, "North", "Beta"),
        (4, "Unknown", "Gamma"),
        (5, "Unknown", "Delta, South"),
        (6, "Unknown", "Côte d'Epsilon"),
        (7, "Unknown", "Zeta"),
        (8, "Unknown", "Eta"),
    ]
    assert sorted(rows_of(star.dates)) == [
        (1, date(2020, 6, 1), 1, 6, 2020, 2),
        (2, date(2020, 6, 2), 2, 6, 2020, 2),
        (3, date(2020, 7, 1), 1, 7, 2020, 3),
        (4, date(2020, 6, 30), 30, 6, 2020, 2),
    ]


def test_confirmed_by_date_is_sorted_chronologically(spark, warehouse):
    assert rows_of(charts.confirmed_by_date(spark, warehouse)) == [
        (date(2020, 6, 1), 141001),
        (date(2020, 6, 2), 42700),
        (date(2020, 6, 30), 195),
        (date(2020, 7, 1), 0),
    ]


def test_rankings_sort_descending_and_break_ties_by_name(spark, warehouse):
    assert rows_of(charts.top_countries_confirmed(spark, warehouse, limit=4)) == [
        ("Alpha", 83100),
        ("Gamma", 50001),
        ("Beta", 50000),
        ("Delta, South", 600),
    ]
    assert rows_of(charts.top_countries_recovered(spark, warehouse))[-3:] == [
        ("Eta", 1),
        ("Côte d'Epsilon", 0),
        ("Delta, South", 0),
    ]
    assert rows_of(charts.deaths_by_country(spark, warehouse))[3:] == [
        (4, "Delta, South", 60),
        (5, "Eta", 7),
        (6, "Zeta", 7),
        (7, "Côte d'Epsilon", 0),
    ]


def test_pie_chart_breaks_ties_at_cutoff_by_name(spark, warehouse):
    slices = rows_of(charts.deaths_top_with_others(spark, warehouse))
    assert [(*rest, round(share, 1)) for *rest, share in slices] == [
        (1, "Beta", 5000, 51.6),
        (2, "Alpha", 4110, 42.4),
        (3, "Gamma", 500, 5.2),
        (4, "Delta, South", 60, 0.6),
        (5, "Eta", 7, 0.1),
        (6, "Autres", 7, 0.1),
    ]


def test_fatality_ranking_excludes_country_exactly_at_threshold(spark, warehouse):
    rates = rows_of(charts.top_fatality_rate(spark, warehouse))
    assert [(name, round(rate, 4)) for name, rate in rates] == [
        ("Alpha", 4.9458),
        ("Gamma", 1.0),
    ]


@pytest.mark.parametrize(
    ("country", "rates"),
    [
        ("Zeta", [125]),
        ("Eta", [0]),
        ("Côte d'Epsilon", [0]),
        ("Theta", []),
        ("alpha", []),
    ],
)
def test_recovery_rates(spark, warehouse, country, rates):
    summary_df = countries.country_summary(spark, warehouse, country)
    assert [row.recovery_rate for row in summary_df.collect()] == rates


def test_lookup_handles_valid_and_invalid_choices(spark, warehouse):
    not_numbers = ["", "-1", " 1", "1.0", "one", None]
    out_of_range = ["0", "8", "9" * 30]
    choices_df = make_df(
        spark,
        "choice string",
        [(text,) for text in ["01", *not_numbers, *out_of_range]],
    )
    assert_same_rows(
        countries.answer_choices(spark, warehouse, choices_df),
        [
            ("01", "ok", "Alpha", "ALPHA", "83,100", "4,110", "22,050", "26.53%"),
            *[(text, "not_a_number", *[None] * 6) for text in not_numbers],
            *[(text, "out_of_range", *[None] * 6) for text in out_of_range],
        ],
    )


def test_global_totals_reconcile_with_staging(spark, folder, warehouse):
    totals_df = charts.global_totals(spark, warehouse)
    assert rows_of(totals_df) == [(183896, 9684, 47401, "183,896", "9,684", "47,401")]
    reconciliation_df = reconcile_totals(spark, warehouse, f"{folder}/staging")
    assert rows_of(reconciliation_df) == [(183896, 183896, 0, True)]
