"""Confirmed case time series by location: trends, reporting gaps and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.measures import median_of_sorted, percent
from casemart.operators.columns import with_column_once
from casemart.operators.ranking import descending_order, top_n_rows
from casemart.plans.reports.charts import CASE_THRESHOLD, RANKING_LENGTH
from casemart.schemas import LOCATION_COLUMNS
from casemart.sources.warehouse import Warehouse, open_star

# Growth rates based on fewer weekly cases than this are mostly noise.
MIN_WEEKLY_CASES = 100


def location_daily_trend(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Zero-fill dates between each location's reports and add a running total and 7-day mean."""
    days_to_next = F.datediff(F.lead("full_date").over(_location_window()), "full_date")
    is_reported = F.col("offset") == 0
    filled_df = (
        open_star(spark, warehouse)
        .daily_confirmed()
        .withColumn("silent_days", F.coalesce(days_to_next - 1, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "location_id",
            F.date_add("full_date", "offset").alias("full_date"),
            is_reported.alias("reported"),
            F.when(is_reported, F.col("confirmed")).otherwise(0.0).alias("confirmed"),
        )
    )
    rolling_window = _location_window().rowsBetween(-6, 0)
    rolling_mean = F.when(
        F.count("*").over(rolling_window) == 7,
        F.sum("confirmed").over(rolling_window) / 7,
    )
    return filled_df.withColumns(
        {"running_confirmed": _running_total(), "mean_7d": rolling_mean}
    )


def location_milestones(
    spark: SparkSession, warehouse: Warehouse, threshold: float = CASE_THRESHOLD
) -> DataFrame:
    """Return when each location first had a case, peaked and exceeded ``threshold`` total cases."""
    day = F.col("full_date")
    confirmed = F.col("confirmed")
    peak = F.max(confirmed).over(Window.partitionBy("location_id"))
    return (
        open_star(spark, warehouse)
        .daily_confirmed()
        .withColumns({"running": _running_total(), "peak": peak})
        .groupBy("location_id")
        .agg(
            F.min(F.when(confirmed > 0, day)).alias("first_case_date"),
            F.min(F.when(confirmed == F.col("peak"), day)).alias("peak_date"),
            F.max(confirmed).alias("peak_confirmed"),
            F.min(F.when(F.col("running") > threshold, day)).alias("threshold_date"),
        )
        .withColumn(
            "days_to_threshold", F.datediff("threshold_date", "first_case_date")
        )
    )


def reporting_gaps(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find missing date ranges after a location's first report. ``is_open`` marks ongoing gaps."""
    star = open_star(spark, warehouse)
    next_report = F.lead("full_date").over(_location_window())
    gaps_df = star.daily_confirmed().select(
        "location_id",
        F.date_add("full_date", 1).alias("gap_start"),
        next_report.alias("next_report"),
    )
    gap_end = F.coalesce(F.date_sub("next_report", 1), star.last_day())
    return gaps_df.select(
        "location_id",
        "gap_start",
        gap_end.alias("gap_end"),
        (F.datediff(gap_end, "gap_start") + 1).alias("gap_days"),
        F.isnull("next_report").alias("is_open"),
    ).where(F.col("gap_days") > 0)


def count_outliers(
    spark: SparkSession,
    warehouse: Warehouse,
    radius_days: int = 7,
    min_values: int = 7,
    deviations: float = 6,
) -> DataFrame:
    """Detect outliers, such as reporting backlogs and large corrections, with a Hampel filter.

    A day is flagged if it lies more than ``deviations`` median absolute deviations (MAD) from the
    median of a centered window. The MAD is floored at 1 to avoid false positives on flat series.
    """
    centered_window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-radius_days, radius_days)
    )
    local_median = F.col("local_median")
    abs_deviations = F.transform("values", lambda value: F.abs(value - local_median))
    threshold = deviations * F.greatest("local_mad", F.lit(1))
    return (
        open_star(spark, warehouse)
        .daily_confirmed()
        .withColumn("values", F.collect_list("confirmed").over(centered_window))
        .where(F.array_size("values") >= min_values)
        .withColumn("values", F.sort_array("values"))
        .transform(with_column_once, "local_median", median_of_sorted("values"))
        .transform(with_column_once, "distances", F.sort_array(abs_deviations))
        .withColumn("local_mad", median_of_sorted("distances"))
        .where(F.abs(F.col("confirmed") - local_median) > threshold)
        .select("location_id", "full_date", "confirmed", "local_median", "local_mad")
    )


def weekly_hotspots(
    spark: SparkSession,
    warehouse: Warehouse,
    limit: int = RANKING_LENGTH,
    min_cases: float = MIN_WEEKLY_CASES,
) -> DataFrame:
    """Return each week's fastest-growing locations with at least ``min_cases`` the week before."""
    star = open_star(spark, warehouse)
    weekly_window = Window.partitionBy("location_id").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(weekly_window) == F.date_sub(
        "week_start", 7
    )
    previous = F.col("previous_confirmed")
    growth_df = (
        star.weekly_confirmed()
        .withColumn(
            "previous_confirmed",
            F.when(is_consecutive, F.lag("confirmed").over(weekly_window)),
        )
        .where(previous >= min_cases)
        .withColumn("growth_pct", percent(F.col("confirmed") - previous, previous))
        .join(star.locations, "location_id")
    )
    sort_order = descending_order("growth_pct", "country_region", "province_state")
    return top_n_rows(growth_df, sort_order, limit, within=["week_start"]).select(
        "week_start",
        "position",
        *LOCATION_COLUMNS,
        "confirmed",
        "previous_confirmed",
        "growth_pct"
    )


def _location_window() -> WindowSpec:
    return Window.partitionBy("location_id").orderBy("full_date")


def _running_total() -> Column:
    return F.sum("confirmed").over(
        _location_window().rowsBetween(Window.unboundedPreceding, 0)
    )
