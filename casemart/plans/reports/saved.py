"""Saved reports with preset parameters for this deployment. Edit them as needed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.plans.reports.adhoc import country_drilldown
from casemart.plans.reports.countries import country_summary
from casemart.plans.reports.dashboards import dashboard_page
from casemart.sources.warehouse import Warehouse

HOME_COUNTRY = "Val d'Ébrune"
WINTER_WAVE = (date(2023, 12, 15), date(2024, 2, 29))


def home_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the home country's totals and recovery rate."""
    return country_summary(spark, warehouse, HOME_COUNTRY)


def home_dashboard(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the full dashboard with the home country selected."""
    return dashboard_page(spark, warehouse, HOME_COUNTRY)


def home_winter_wave(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Run the saved SQL query for the home country's monthly province totals in the winter wave."""
    return country_drilldown(spark, warehouse, HOME_COUNTRY, *WINTER_WAVE)
