"""Estimate each country's case-to-death lag and reporting delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_day
from casemart.functions.measures import null_if_zero
from casemart.operators.cleaning import get_valid_reports
from casemart.scratch import checkpoint
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source
from casemart.sources.warehouse import Warehouse, open_star

CANDIDATE_LAGS = range(3, 22)
# Cases use a centred 7-day moving average to smooth out the weekend dip.
HALF_WEEK = 3
# Fit errors equal to this many decimals are ties; smaller differences are floating-point noise.
TIE_DECIMALS = 13


def deaths_lag_model(
    spark: SparkSession,
    warehouse: Warehouse,
    lags: range = CANDIDATE_LAGS,
    min_training_days: int = 14,
) -> DataFrame:
    """Regress each country's daily deaths on lagged cases and return the best-fitting lag.

    Every lag is fitted by least squares, without an intercept, on the same days: those with enough
    history for the longest lag. Ties go to the shortest lag. ``fatality_rate`` is the fitted
    coefficient as a percentage.
    """
    country_window = Window.partitionBy("country_region").orderBy("day_number")
    lagged_means = [
        F.zeroifnull(F.sum("total_confirmed").over(window)) / 7
        for window in (
            country_window.rangeBetween(-lag - HALF_WEEK, -lag + HALF_WEEK)
            for lag in lags
        )
    ]
    days_since_start = F.col("day_number") - F.min("day_number").over(country_window)
    cases = F.col("cases")
    deaths = F.col("total_deaths")
    rate = F.zeroifnull(F.try_divide(F.sum(cases * deaths), F.sum(cases * cases)))
    r_squared = F.zeroifnull(
        F.try_divide(rate * F.sum(cases * deaths), F.sum(deaths * deaths))
    )
    return (
        open_star(spark, warehouse)
        .country_day_totals()
        .withColumn("day_number", F.unix_date("full_date"))
        .withColumns({"age": days_since_start, "means": F.array(*lagged_means)})
        .where(F.col("age") >= max(lags) + HALF_WEEK)
        .withColumn("by_lag", F.map_from_arrays(F.lit(list(lags)), "means"))
        .select(
            "country_region",
            "total_deaths",
            F.explode("by_lag").alias("lag_days", "cases"),
        )
        .groupBy("country_region", "lag_days")
        .agg(
            F.count("*").alias("training_days"),
            F.round(1 - r_squared, TIE_DECIMALS).alias("unexplained"),
            (rate * 100).alias("fatality_rate"),
        )
        .where(F.col("training_days") >= min_training_days)
        .groupBy("country_region", "training_days")
        .agg(F.min(F.struct("unexplained", "lag_days", "fatality_rate")).alias("best"))
        .select(
            "country_region", "training_days", "best.lag_days", "best.fatality_rate"
        )
    )


def nowcast_recent_days(
    spark: SparkSession, feed: Source, max_delay: int = 14
) -> DataFrame:
    """Scale up each country's recent daily counts to account for late-arriving reports.

    A day is settled after ``max_delay`` days, and later reports are ignored. A recent day's
    ``completeness`` is the fraction of settled days' reports that had arrived by the same age.
    """
    arrivals = checkpoint(
        get_valid_reports(read_feed(spark, feed, "received_at"))
        .groupBy(
            "country_region",
            "full_date",
            calendar_day("received_at").alias("received_date"),
        )
        .agg(F.count("*").alias("reports"), F.sum("confirmed").alias("confirmed"))
    )
    as_of_date = arrivals.agg(F.max("received_date")).scalar()
    delay = F.datediff("received_date", "full_date")
    is_settled = F.col("age") >= max_delay

    # Group settled reports by delay and recent days by age in the same column, so a running sum
    # of settled reports gives each recent day's completeness.
    country_window = Window.partitionBy("country_region")
    cumulative_reports = F.sum("settled_reports").over(country_window.orderBy("days"))
    completeness = F.zeroifnull(cumulative_reports) / F.sum("settled_reports").over(
        country_window
    )
    return (
        arrivals.where(delay.between(0, max_delay))
        .withColumn("age", F.datediff(as_of_date, "full_date"))
        .groupBy(
            "country_region",
            F.when(is_settled, delay).otherwise(F.col("age")).alias("days"),
        )
        .agg(
            F.sum(F.when(is_settled, F.col("reports"))).alias("settled_reports"),
            F.max(F.when(~is_settled, F.col("full_date"))).alias("full_date"),
            F.sum(F.when(~is_settled, F.col("confirmed"))).alias("reported_confirmed"),
        )
        .withColumn("completeness", completeness)
        .dropna(subset="full_date")
        .select("country_region", "full_date", "reported_confirmed", "completeness")
        .withColumn(
            "expected_confirmed",
            F.col("reported_confirmed") / null_if_zero(F.col("completeness")),
        )
    )
