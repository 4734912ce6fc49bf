"""Tests for column expressions, using Python's parsing and formatting as the reference."""

import csv
import io
import itertools
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemart.functions import dates, delimited, display, measures, names, values
from casemart.functions.segmentation import optimal_segment_boundaries
from tests.datasets import INVALID_DATES, make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(inputs)))
    return [
        value
        for _, value in sorted(df.select("position", column_fn(df.value)).collect())
    ]


def test_parse_date_accepts_supported_formats(spark):
    texts = ["6/1/2020", "06/01/2020", "06/1/2020", "2020-06-01", "2020-06-01 23:30:00"]
    assert set(evaluate(spark, dates.parse_date, texts)) == {date(2020, 6, 1)}


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = ["2024-04-05 24:00:00", "2024-04-05 10:00:60", "٢٠٢٤-04-05", "2/29/1900"]
    texts += INVALID_DATES
    assert set(evaluate(spark, dates.parse_date, texts)) == {None}


def test_parse_date_matches_python_calendar_validation(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    days = list(
        itertools.product(
            [0, 1, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33)
        )
    )
    for template in (
        "{1}/{2}/{0:04}",
        "{1:02}/{2:02}/{0:04}",
        "{0:04}-{1:02}-{2:02} 00:00:00",
    ):
        parsed = evaluate(
            spark, dates.parse_date, [template.format(*parts) for parts in days]
        )
        assert parsed == [try_make_date(*parts) for parts in days]


def test_parse_date_falls_back_to_extra_formats(spark):
    def parse(text):
        return dates.parse_date(text, ["d/M/yyyy", "d.M.yy"])

    parsed = evaluate(spark, parse, ["6/1/2020", "25/4/2020", "1.6.20", "soon"])
    assert parsed == [date(2020, 6, 1), date(2020, 4, 25), date(2020, 6, 1), None]


def test_strict_date_parsing_reports_invalid_value(spark):
    with pytest.raises(PySparkException, match="Unreadable date: '2020-13-01'"):
        evaluate(spark, dates.parse_date_or_fail, ["2020-13-01"])


def test_parse_number_accepts_only_valid_numeric_strings(spark):
    valid = {"300.0": 300, "-5": -5, "+2": 2, "1.5e+02": 150, "1.0E-4": 0.0001}
    invalid = [
        "1,204",
        "12 cases",
        " 1",
        "1\n",
        ".5",
        "5.",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "",
        None,
    ]
    assert evaluate(spark, values.parse_number, valid) == list(valid.values())
    assert set(evaluate(spark, values.parse_number, invalid)) == {None}


@given(st.lists(st.floats(-1e15, 1e15), min_size=20))
def test_thousands_text_truncates_like_python(spark, numbers):
    numbers = [1234567.9, -0.5, -0.0, 1.2, -1000.0, 999.999, *numbers]
    texts = evaluate(spark, display.thousands_text, numbers, "double")
    assert texts == [f"{int(number):,}" for number in numbers]


@pytest.mark.parametrize("decimals", [1, 2])
def test_format_percent_rounds_like_python(spark, decimals):
    numbers = [
        12345.678,
        -0.001,
        *[thousandths / 1000 for thousandths in range(-200, 3000, 5)],
    ]
    texts = evaluate(
        spark, lambda value: display.format_percent(value, decimals), numbers, "double"
    )
    assert texts == [f"{number:.{decimals}f}%" for number in numbers]


def test_format_percent_normalizes_negative_zero_and_preserves_null(spark):
    texts = evaluate(
        spark, lambda value: display.format_percent(value, 1), [-0.0, None], "double"
    )
    assert texts == ["0.0%", None]


def test_percent_functions_differ_on_non_positive_denominators(spark):
    def evaluate_rate(rate_fn):
        return evaluate(
            spark, lambda denom: rate_fn(F.lit(5.0), denom), [4.0, 0.0, -4.0], "double"
        )

    assert evaluate_rate(measures.percent) == [125, None, -125]
    assert evaluate_rate(measures.percent_or_zero) == [125, 0, 0]


def test_titles_use_full_unicode_upper_case(spark):
    texts = ["Côte d'Epsilon", "Straße", "Велмория", ""]
    assert evaluate(spark, display.title_text, texts) == [
        text.upper() for text in texts
    ]


def test_canonical_name_normalizes_only_case_spaces_and_unicode_form(spark):
    decomposed = "I\N{COMBINING CIRCUMFLEX ACCENT}le haute"
    spellings = ["  Île   HAUTE ", decomposed, "Ile haute", "île\thaute"]
    canonical = evaluate(spark, names.canonical_name, spellings)
    assert canonical == ["île haute", "île haute", "ile haute", "île\thaute"]


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "]", "\\"])
@given(st.lists(st.lists(st.text('a ",|\t]\\é'), min_size=1), min_size=20))
def test_csv_round_trip_preserves_fields(spark, delimiter, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)

    def parse(line):
        return F.transform(delimited.split_fields(line, delimiter), delimited.unquote)

    assert evaluate(spark, parse, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"""']
    assert set(evaluate(spark, delimited.split_fields, lines)) == {None}


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    lines = ['"' + 'a""' * 100_000 + '",b', '"a",' * 100_000]
    assert evaluate(
        spark, lambda line: F.size(delimited.split_fields(line)), lines
    ) == [2, 100_001]


def test_split_fields_rejects_multi_character_delimiter():
    with pytest.raises(ValueError, match="one character"):
        delimited.split_fields(None, "::")


def test_segment_boundaries_minimize_squared_error(spark):
    def compute_sse(series, boundaries):
        segments = [
            np.array(series[start:stop])
            for start, stop in itertools.pairwise(boundaries)
        ]
        return sum(segment.var() * len(segment) for segment in segments)

    rng = random.Random(1)
    batch = [
        [offset + float(rng.randrange(spread)) for _ in range(rng.randint(1, 11))]
        for offset, spread in [(0, 1), (0, 3), (-50, 1000), (1e9, 10)] * 25
    ]
    actual = evaluate(
        spark,
        lambda series: optimal_segment_boundaries(series, 4),
        batch,
        "array<double>",
    )
    for series, boundaries in zip(batch, actual, strict=True):
        size = len(series)
        candidates = [
            [0, *splits, size]
            for splits in itertools.combinations(range(1, size), min(4, size) - 1)
        ]
        assert boundaries in candidates
        assert compute_sse(series, boundaries) == pytest.approx(
            min(compute_sse(series, c) for c in candidates)
        )
