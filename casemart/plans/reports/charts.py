"""Datasets for the standard charts and global indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.display import format_counts
from casemart.functions.measures import fatality_rate
from casemart.operators.ranking import (
    descending_order,
    top_n_rows,
    top_n_with_remainder,
    with_position,
)
from casemart.schemas import TOTAL_COLUMNS
from casemart.sources.warehouse import Warehouse, open_star

# Dashboard settings: bars per ranking, slices per pie chart, the label of the remainder slice,
# and the number of confirmed cases above which an outbreak is large enough to compare.
RANKING_LENGTH = 10
PIE_SLICES = 5
OTHERS_LABEL = "Autres"
CASE_THRESHOLD = 50_000


def exceeds_case_threshold(threshold: float = CASE_THRESHOLD) -> Column:
    return F.col("total_confirmed") > threshold


def rank_countries(
    countries: DataFrame, measure: str, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return ``position``, ``country_region`` and ``measure`` for that measure's top countries."""
    country_values = countries.select("country_region", measure)
    return top_n_rows(
        country_values, descending_order(measure, "country_region"), limit
    )


def rank_by_fatality_rate(
    country_totals: DataFrame,
    limit: int = RANKING_LENGTH,
    threshold: float = CASE_THRESHOLD,
) -> DataFrame:
    eligible_countries = country_totals.where(exceeds_case_threshold(threshold))
    rates = eligible_countries.withColumn("fatality_rate", fatality_rate())
    return rank_countries(rates, "fatality_rate", limit)


def build_deaths_pie(
    country_totals: DataFrame, slices: int = PIE_SLICES, keep_empty: bool = False
) -> DataFrame:
    return top_n_with_remainder(
        country_totals,
        "country_region",
        "total_deaths",
        slices,
        OTHERS_LABEL,
        keep_empty=keep_empty,
    )


def confirmed_by_date(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return global confirmed cases for each date with facts, oldest first. Not a running total."""
    daily_totals = open_star(spark, warehouse).date_totals()
    return daily_totals.select("full_date", "total_confirmed").orderBy("full_date")


def top_countries_confirmed(
    spark: SparkSession, warehouse: Warehouse, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top countries by confirmed cases, in descending order."""
    totals = open_star(spark, warehouse).country_totals()
    return rank_countries(totals, "total_confirmed", limit).drop("position")


def top_countries_recovered(
    spark: SparkSession, warehouse: Warehouse, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top countries by recoveries, in descending order."""
    totals = open_star(spark, warehouse).country_totals()
    return rank_countries(totals, "total_recovered", limit).drop("position")


def top_fatality_rate(
    spark: SparkSession,
    warehouse: Warehouse,
    limit: int = RANKING_LENGTH,
    threshold: float = CASE_THRESHOLD,
) -> DataFrame:
    """Return the top countries by deaths per 100 cases, among those above ``threshold`` cases."""
    totals = open_star(spark, warehouse).country_totals()
    return rank_by_fatality_rate(totals, limit, threshold).drop("position")


def deaths_by_country(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rank all countries that have facts by total deaths."""
    deaths = (
        open_star(spark, warehouse)
        .country_totals()
        .select("country_region", "total_deaths")
    )
    return with_position(deaths, descending_order("total_deaths", "country_region"))


def deaths_top_with_others(
    spark: SparkSession, warehouse: Warehouse, slices: int = PIE_SLICES
) -> DataFrame:
    """Return the top countries by deaths plus a remainder row, each with its share of the total."""
    return build_deaths_pie(open_star(spark, warehouse).country_totals(), slices)


def global_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the three grand totals as numbers and formatted text, or nulls if no facts exist."""
    return (
        open_star(spark, warehouse).totals_by().select(*TOTAL_COLUMNS, *format_counts())
    )
