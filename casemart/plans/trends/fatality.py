"""Case fatality rates by country over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.measures import percent
from casemart.sources.warehouse import Warehouse, open_star

WINDOW_DAYS = 28
# Deaths lag the corresponding confirmed cases by about two weeks.
LAG_DAYS = 14


def rolling_fatality_rate(
    spark: SparkSession, warehouse: Warehouse, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Return the 28-day fatality rate (%), with cases lagged ``lag_days``, and the rate to date."""
    country_window = Window.partitionBy("country_region").orderBy("day_number")
    rolling_window = country_window.rangeBetween(1 - WINDOW_DAYS, 0)
    lagged_window = country_window.rangeBetween(1 - WINDOW_DAYS - lag_days, -lag_days)
    deaths = F.sum("total_deaths")
    confirmed = F.sum("total_confirmed")
    return (
        open_star(spark, warehouse)
        .country_day_totals()
        .withColumn("day_number", F.unix_date("full_date"))
        .select(
            "country_region",
            "full_date",
            deaths.over(rolling_window).alias("deaths_28d"),
            F.coalesce(confirmed.over(lagged_window), F.lit(0.0)).alias(
                "confirmed_28d"
            ),
            percent(deaths.over(rolling_window), confirmed.over(lagged_window)).alias(
                "lagged_rate"
            ),
            percent(deaths.over(country_window), confirmed.over(country_window)).alias(
                "rate_to_date"
            ),
        )
    )
