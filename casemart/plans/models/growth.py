"""Estimate each location's current case level, trend and growth rate."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.sources.warehouse import Warehouse, open_star

# Daily log growth at or below this threshold is treated as flat and has no doubling time.
FLAT_SLOPE_THRESHOLD = 0.001


def smooth_level_trend(
    spark: SparkSession,
    warehouse: Warehouse,
    level_gain: float = 1 / 4,
    trend_gain: float = 1 / 32,
) -> DataFrame:
    """Return each location's latest level and daily trend, using Holt's linear smoothing.

    Each report updates both by a fraction of its forecast error. On days without a report,
    the level is extrapolated along the trend.
    """

    def build_state(day: Column, level: Column, trend: Column) -> Column:
        return F.struct(
            day.alias("last_date"), level.alias("level"), trend.alias("trend")
        )

    def update_state(state: Column, report: Column) -> Column:
        elapsed_days = F.datediff(report["full_date"], state["last_date"])
        predicted = state["level"] + elapsed_days * state["trend"]
        residual = report["confirmed"] - predicted
        return build_state(
            report["full_date"],
            predicted + level_gain * residual,
            state["trend"] + trend_gain * residual,
        )

    # Initialising from the first report makes its residual zero, so it needs no special case.
    first_report = F.col("reports")[0]
    initial_state = build_state(
        first_report["full_date"], first_report["confirmed"], F.lit(0.0)
    )
    return (
        open_star(spark, warehouse)
        .daily_confirmed()
        .groupBy("location_id")
        .agg(
            F.count("*").alias("observed_days"),
            F.sort_array(F.collect_list(F.struct("full_date", "confirmed"))).alias(
                "reports"
            ),
        )
        .withColumn("final", F.aggregate("reports", initial_state, update_state))
        .select(
            "location_id",
            "final.last_date",
            "observed_days",
            "final.level",
            "final.trend",
        )
    )


def growth_rate_fit(
    spark: SparkSession, warehouse: Warehouse, window_days: int = 28, min_days: int = 7
) -> DataFrame:
    """Fit an exponential curve to each location's recent cases and compute its doubling time."""
    star = open_star(spark, warehouse)
    day_offset = F.datediff("full_date", star.last_day())
    slope = F.col("slope")
    return (
        star.on_days(day_offset > -window_days)
        .daily_confirmed()
        .where(F.col("confirmed") > 0)
        .select(
            "location_id",
            day_offset.alias("day"),
            F.log("confirmed").alias("log_cases"),
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("days_used"),
            F.regr_slope("log_cases", "day").alias("slope"),
            F.regr_intercept("log_cases", "day").alias("intercept"),
        )
        .where(F.col("days_used") >= min_days)
        .select(
            "location_id",
            "days_used",
            F.exp(slope).alias("daily_factor"),
            F.exp("intercept").alias("fitted_latest"),
            F.when(slope > FLAT_SLOPE_THRESHOLD, math.log(2) / slope).alias(
                "doubling_days"
            ),
        )
    )
