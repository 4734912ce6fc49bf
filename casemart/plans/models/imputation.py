"""Impute case counts for days missing from a location's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.columns import with_column_once
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import with_position
from casemart.scratch import materialize
from casemart.sources.warehouse import Warehouse, open_star


def estimate_missing_days(
    spark: SparkSession, warehouse: Warehouse, iterations: int = 10
) -> DataFrame:
    """Impute cases for gaps within a location's history, on days when its country has reports.

    Cases are modelled as the location's size factor times its country's daily curve, fitted
    alternately for ``iterations`` rounds. Each location's observations and each country's curve
    occupy one row, so an iteration is a lookup join and a partial aggregation, and no single task
    has to hold a whole country's data.
    """
    if iterations < 1:
        raise ValueError("At least one sweep is needed.")
    star = open_star(spark, warehouse)
    calendar = with_position(
        star.dates.select("date_id", "full_date"), ["full_date"], "day"
    )
    observation = F.struct("day", F.greatest("confirmed", F.lit(0)).alias("cases"))
    locations = materialize(
        lookup_join(star.facts, calendar, ["date_id"])
        .groupBy("location_id", "day")
        .agg(F.sum("confirmed").alias("confirmed"))
        .groupBy("location_id")
        .agg(
            F.collect_list(observation).alias("cells"),
            F.sum(observation["cases"]).alias("all_cases"),
        )
        .join(star.locations.select("location_id", "country_region"), "location_id")
    )

    location_sizes = locations.withColumn(
        "size", F.col("all_cases") / F.array_size("cells")
    )
    curves = _fit_curves(location_sizes)
    for _ in range(iterations - 1):
        location_sizes = _fit_sizes(locations, curves)
        curves = _fit_curves(location_sizes)

    days = F.col("cells.day")
    missing_days = F.array_except(
        F.sequence(F.array_min(days), F.array_max(days)), days
    )
    estimate = F.col("size") * F.element_at("curve", F.col("day"))
    estimates = (
        lookup_join(location_sizes, curves, ["country_region"])
        .withColumn("day", F.explode(missing_days))
        .select("location_id", "day", estimate.alias("estimated_confirmed"))
        .dropna()
    )
    dated_estimates = lookup_join(estimates, calendar, ["day"])
    return dated_estimates.select("location_id", "full_date", "estimated_confirmed")


def _fit_sizes(locations: DataFrame, curves: DataFrame) -> DataFrame:
    exposure = F.aggregate(
        "cells.day", F.lit(0.0), lambda acc, day: acc + F.element_at("curve", day)
    )
    with_curve = lookup_join(locations, curves, ["country_region"])
    return with_curve.withColumn(
        "size", _divide_or_zero(F.col("all_cases"), exposure)
    ).drop("curve")


def _fit_curves(location_sizes: DataFrame) -> DataFrame:
    """Fit each country's ``curve`` as an array indexed by day, null on days without reports."""
    entries = F.collect_list(F.struct("day", "factor"))
    curve = F.transform(
        F.sequence(F.lit(1), "last_day"), lambda day: F.col("factors")[day]
    )
    return materialize(
        location_sizes.select("country_region", "size", F.inline("cells"))
        .groupBy("country_region", "day")
        .agg(_divide_or_zero(F.sum("cases"), F.sum("size")).alias("factor"))
        .groupBy("country_region")
        .agg(entries.alias("entries"), F.max("day").alias("last_day"))
        .transform(with_column_once, "factors", F.map_from_entries("entries"))
        .select("country_region", curve.alias("curve"))
    )


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.zeroifnull(F.try_divide(dividend, divisor))
