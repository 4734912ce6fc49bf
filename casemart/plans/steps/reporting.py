"""Intermediate joins, aggregations and rankings used to build the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions import measures
from casemart.operators.ranking import descending_order, with_position
from casemart.plans.reports import charts
from casemart.plans.reports.adhoc import run_sql
from casemart.plans.reports.charts import PIE_SLICES
from casemart.plans.reports.countries import country_list, with_deaths_share
from casemart.plans.reports.saved import HOME_COUNTRY
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, TOTAL_COLUMNS
from casemart.sources.warehouse import Warehouse, open_star

FACTS_PER_DAY = """
SELECT full_date, count(*) AS fact_rows FROM fact_cases JOIN dim_date USING (date_id) GROUP BY 1
"""
MEMBERS_OF_COUNTRY = """
SELECT location_id, province_state, coalesce(fact_rows, 0) AS fact_rows
FROM dim_location
LEFT JOIN (SELECT location_id, count(*) AS fact_rows FROM fact_cases GROUP BY 1) USING (location_id)
WHERE country_region = :country
"""


def dated_facts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Join facts to the date dimension, returning the rows included in reports by date."""
    star = open_star(spark, warehouse)
    return star.with_dates(star.facts).select(
        "location_id", "full_date", *COUNT_COLUMNS
    )


def located_facts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Join facts to the location dimension, returning the rows included in reports by location."""
    star = open_star(spark, warehouse)
    return star.with_locations(star.facts).select(
        *LOCATION_COLUMNS, "date_id", *COUNT_COLUMNS
    )


def country_facts(
    spark: SparkSession, warehouse: Warehouse, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the fact rows included in one country's summary."""
    return located_facts(spark, open_star(spark, warehouse).in_country(country))


def facts_per_day(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count fact rows per date to help detect duplicate loads."""
    return run_sql(spark, warehouse, FACTS_PER_DAY)


def members_of_country(
    spark: SparkSession, warehouse: Warehouse, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return a country's locations with their fact row counts."""
    star = open_star(spark, warehouse).in_country(country)
    return run_sql(spark, star, MEMBERS_OF_COUNTRY, {"country": country})


def world_sums(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the fact row count and the global confirmed, deaths and recovered totals."""
    return open_star(spark, warehouse).totals_by()


def country_sums(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the per-country totals used by all country rankings."""
    return open_star(spark, warehouse).country_totals()


def reporting_location_sums(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return totals per location. Locations without facts are omitted rather than null-filled."""
    return (
        open_star(spark, warehouse)
        .location_totals()
        .select(*LOCATION_COLUMNS, *TOTAL_COLUMNS)
    )


def days_in_order(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the confirmed, deaths and recovered totals per date, oldest first."""
    return open_star(spark, warehouse).date_totals().orderBy("full_date")


def countries_by_confirmed(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sort all countries by confirmed cases, in the same order as the top-ten ranking."""
    confirmed_df = country_sums(spark, warehouse).select(
        "country_region", "total_confirmed"
    )
    return confirmed_df.orderBy(*descending_order("total_confirmed", "country_region"))


def distinct_countries(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the distinct country names in the location dimension, including spelling variants."""
    return open_star(spark, warehouse).countries()


def numbered_locations(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Assign each location a row number, ordered by country and then province."""
    locations_df = open_star(spark, warehouse).locations
    return with_position(locations_df, ["country_region", "province_state"])


def country_at(
    spark: SparkSession, warehouse: Warehouse, position: int = 1
) -> DataFrame:
    """Return the country at ``position`` in the country list, or no rows if out of range."""
    return country_list(spark, warehouse).where(F.col("position") == position)


def fatality_bases(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each country's fatality rate denominator, or null (no rate) if it has no cases."""
    denominator = measures.null_if_zero(F.col("total_confirmed"))
    return country_sums(spark, warehouse).select(
        "country_region", denominator.alias("rate_base")
    )


def fatality_rates(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return fatality rates for all countries, even those below the ranking's case threshold."""
    rate = measures.fatality_rate().alias("fatality_rate")
    return country_sums(spark, warehouse).select("country_region", rate)


def recovery_rates(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each country's recovery rate, or 0 if it has no cases."""
    rate = measures.recovery_rate().alias("recovery_rate")
    return country_sums(spark, warehouse).select("country_region", rate)


def comparable_countries(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the countries that exceed the case threshold for the fatality ranking."""
    return country_sums(spark, warehouse).where(charts.exceeds_case_threshold())


def top_countries_deaths(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the top ten countries by deaths, including those just below the pie chart cutoff."""
    return charts.rank_countries(country_sums(spark, warehouse), "total_deaths")


def pie_leaders(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the countries that have their own slice in the deaths pie chart."""
    return charts.rank_countries(
        country_sums(spark, warehouse), "total_deaths", PIE_SLICES
    )


def pie_followers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the countries grouped into the pie chart's remainder slice."""
    return charts.deaths_by_country(spark, warehouse).where(
        F.col("position") > PIE_SLICES
    )


def pie_slices(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the top countries plus the remainder slice, which is present even with no facts."""
    return charts.build_deaths_pie(
        country_sums(spark, warehouse), keep_empty=True
    ).drop("share_pct")


def pie_remainder(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the total deaths in the pie chart's remainder slice."""
    return (
        pie_slices(spark, warehouse)
        .where(F.col("position") > PIE_SLICES)
        .select("total_deaths")
    )


def deaths_shares(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each country's percentage of global deaths."""
    shares_df = with_deaths_share(country_sums(spark, warehouse))
    return shares_df.select("country_region", "total_deaths", "deaths_share")
