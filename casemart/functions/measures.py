"""Sums, rates and comparisons of case counts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.schemas import COUNT_COLUMNS, TOTAL_COLUMNS


def sum_counts() -> list[Column]:
    """Sum the three count columns, aliased as ``total_<count>``, e.g. ``total_confirmed``."""
    return [
        F.sum(count).alias(total)
        for count, total in zip(COUNT_COLUMNS, TOTAL_COLUMNS, strict=True)
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name. Used to combine partial sums."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def null_if_zero(value: Column) -> Column:
    return F.when(value != 0, value)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an uncapped, unrounded percentage of ``whole``; null if ``whole`` is 0."""
    return part / null_if_zero(whole) * 100


def percent_or_zero(part: Column, whole: Column) -> Column:
    """Like :func:`percent`, but return 0 unless ``whole`` is positive."""
    return F.when(whole > 0, percent(part, whole)).otherwise(0.0)


def fatality_rate() -> Column:
    return percent(F.col("total_deaths"), F.col("total_confirmed"))


def recovery_rate() -> Column:
    return percent_or_zero(F.col("total_recovered"), F.col("total_confirmed"))


def within_tolerance(difference: Column, tolerance: float) -> Column:
    """Return whether the absolute difference is strictly less than ``tolerance``."""
    return F.abs(difference) < tolerance


def median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted, null-free array, averaging the middle two for even sizes."""
    size = F.array_size(array_col)
    return (
        F.get(array_col, F.shiftright(size - 1, 1))
        + F.get(array_col, F.shiftright(size, 1))
    ) / 2


def linear_score(
    features: Column, weights: Iterable[float], intercept: float
) -> Column:
    """Score a feature array with a fitted linear model, using native expressions to avoid a UDF."""
    terms = (features[index] * float(weight) for index, weight in enumerate(weights))
    return sum(terms, F.lit(intercept))
