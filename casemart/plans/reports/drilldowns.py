"""Rollups and drilldowns of the standard metrics along the date and location dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import month_label, quarter_label, year_label
from casemart.functions.measures import fatality_rate, percent, sum_counts, sum_columns
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import (
    descending_order,
    number_rows,
    top_n_with_remainder,
)
from casemart.operators.star import Star
from casemart.plans.reports.charts import OTHERS_LABEL, PIE_SLICES, RANKING_LENGTH
from casemart.schemas import TOTAL_COLUMNS
from casemart.scratch import materialize
from casemart.sources.warehouse import Warehouse, open_star


def calendar_rollup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Roll up country totals and reporting location counts by month, quarter, year and all time."""
    month = F.col("month_start")
    periods = F.map_from_arrays(
        F.lit(["month", "quarter", "year", "all"]),
        F.array(
            month_label(month), quarter_label(month), year_label(month), F.lit("all")
        ),
    )
    # Pre-aggregate facts to one row per location and month before exploding to four grains.
    return (
        _monthly_location_totals(open_star(spark, warehouse))
        .select("*", F.explode(periods).alias("grain", "period_label"))
        .groupBy("country_region", "grain", "period_label")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            F.count_distinct("location_id").alias("reporting_locations")
        )
        .withColumn("fatality_rate", fatality_rate())
    )


def location_rollup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Roll up totals by province, country and world, each with its share of its parent's cases."""
    grain_name = (
        F.when(F.grouping("country_region") == 1, "world")
        .when(F.grouping("province_state") == 1, "country")
        .otherwise("province")
    )
    rollup = materialize(
        open_star(spark, warehouse)
        .location_totals()
        .rollup("country_region", "province_state")
        .agg(grain_name.alias("grain"), *sum_columns(*TOTAL_COLUMNS))
    )

    grain = F.col("grain")
    confirmed = F.col("total_confirmed")
    country_totals = rollup.where(grain == "country").select(
        "country_region", confirmed.alias("whole")
    )
    global_total = rollup.where(grain == "world").agg(F.max(confirmed)).scalar()
    parent_total = F.when(grain == "province", F.col("whole")).when(
        grain == "country", global_total
    )
    return (
        lookup_join(rollup, country_totals, ["country_region"], "left")
        .withColumn("share_pct", percent(confirmed, parent_total))
        .select(
            "grain", "country_region", "province_state", *TOTAL_COLUMNS, "share_pct"
        )
    )


def top_provinces_with_others(
    spark: SparkSession, warehouse: Warehouse, slices: int = PIE_SLICES
) -> DataFrame:
    """Return each country's top provinces by deaths plus a remainder row."""
    province_totals = open_star(spark, warehouse).location_totals()
    return top_n_with_remainder(
        province_totals,
        "province_state",
        "total_deaths",
        slices,
        OTHERS_LABEL,
        within=["country_region"],
    )


def monthly_country_ranking(
    spark: SparkSession, warehouse: Warehouse, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return each month's top countries by cases, with their share and previous month's rank."""
    totals = (
        _monthly_location_totals(open_star(spark, warehouse))
        .groupBy("month_start", "country_region")
        .agg(*sum_columns("total_confirmed"))
    )
    # Rank all countries, since a top country may have been outside the top N the previous month.
    sort_order = ["month_start", *descending_order("total_confirmed", "country_region")]
    numbered = number_rows(totals, sort_order, "number")
    monthly_stats = numbered.groupBy("month_start").agg(
        F.min("number").alias("first_number"),
        F.sum("total_confirmed").alias("month_confirmed"),
    )
    country_window = Window.partitionBy("country_region").orderBy("month_start")
    has_previous_month = F.lag("month_start").over(country_window) == F.add_months(
        "month_start", -1
    )
    return (
        numbered.join(monthly_stats, "month_start")
        .withColumn(
            "position", (F.col("number") - F.col("first_number") + 1).cast("int")
        )
        .select(
            "month_start",
            "position",
            "country_region",
            "total_confirmed",
            F.when(has_previous_month, F.lag("position").over(country_window)).alias(
                "previous_position"
            ),
            percent(F.col("total_confirmed"), F.col("month_confirmed")).alias(
                "share_pct"
            ),
        )
        .where(F.col("position") <= limit)
    )


def _monthly_location_totals(star: Star) -> DataFrame:
    """Aggregate facts by location and month, then join the location dimension."""
    return (
        star.with_dates(star.facts)
        .groupBy("location_id", F.trunc("full_date", "month").alias("month_start"))
        .agg(*sum_counts())
        .join(star.locations, "location_id")
    )
