"""Backtest per-location forecasts on a holdout period and publish forecasts as a feed."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casemart.functions.measures import sum_columns, sum_or_zero
from casemart.operators.cleaning import typed_counts
from casemart.operators.forecasting import DECIMALS, forecast
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS
from casemart.scratch import materialize, new_folder
from casemart.sources.feeds import write_feed
from casemart.sources.warehouse import Warehouse, open_star

HORIZON_DAYS = 14
BASELINE_VALUES = 7
# Lookback period for estimating which weekdays a location reports on.
SEASONALITY_WEEKS = 4

log = logging.getLogger(__name__)


def forecast_backtest(
    spark: SparkSession,
    warehouse: Warehouse,
    horizon_days: int = HORIZON_DAYS,
    min_history: int = 28,
) -> DataFrame:
    """Hold out the last ``horizon_days`` days and return their forecasts alongside the actuals.

    ``baseline`` is a naive forecast: the mean of the last seven reported days. Locations with
    fewer than ``min_history`` reported days before the holdout period are excluded.
    """
    star = open_star(spark, warehouse)
    cutoff = F.date_sub(star.last_day(), horizon_days)
    daily = materialize(star.daily_confirmed())

    newest_first = F.sort_array(
        F.collect_list(F.struct("full_date", "confirmed")), asc=False
    )
    baselines = (
        daily.where(F.col("full_date") <= cutoff)
        .groupBy("location_id")
        .agg(newest_first.alias("days"))
        .where(F.array_size("days") >= min_history)
        .select("location_id", F.inline(F.slice("days", 1, BASELINE_VALUES)))
        .groupBy("location_id")
        .agg(F.avg("confirmed").alias("baseline"))
    )
    holdout = daily.where(F.col("full_date") > cutoff).withColumnRenamed(
        "confirmed", "actual"
    )
    history = daily.withColumnRenamed("confirmed", "value")
    results = materialize(
        forecast(
            history, holdout.join(baselines, "location_id"), ["location_id"], cutoff
        )
    )
    log.info(
        "Total absolute error: model %.1f, baseline %.1f.",
        *sum_absolute_errors(results)
    )
    return results


def sum_absolute_errors(backtest: DataFrame) -> Row:
    """Return the total absolute error of the ``predicted`` and ``baseline`` columns."""
    errors = [
        sum_or_zero(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("predicted", "baseline")
    ]
    return backtest.agg(*errors).first()


def forecast_feed(
    spark: SparkSession,
    warehouse: Warehouse,
    output: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each location's three counts beyond the warehouse's last date, write them to
    ``output`` as a raw CSV feed that the loader accepts, and return that feed.

    Each forecast is weighted by the location's recent reporting frequency on that weekday, so
    locations that report weekly are not overcounted sevenfold and inactive locations get zeros.
    """
    star = open_star(spark, warehouse)
    keys = ["location_id", "full_date"]
    daily = materialize(
        star.with_dates(star.facts).groupBy(*keys).agg(*sum_columns(*COUNT_COLUMNS))
    )

    age, days_ahead = F.col("age"), F.col("ahead")
    same_weekday = F.filter(
        "recent_ages", lambda days_ago: (days_ago + days_ahead) % 7 == 0
    )
    targets = (
        daily.withColumn("age", F.datediff(star.last_day(), "full_date"))
        .groupBy("location_id")
        .agg(
            F.collect_list(F.when(age < 7 * SEASONALITY_WEEKS, age)).alias(
                "recent_ages"
            )
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumns(
            {
                "full_date": F.date_add(star.last_day(), days_ahead),
                "chance": F.array_size(same_weekday) / SEASONALITY_WEEKS,
            }
        )
        .select(*keys, "chance", F.explode(F.lit(list(COUNT_COLUMNS))).alias("measure"))
    )
    history = daily.unpivot(keys, list(COUNT_COLUMNS), "measure", "value")
    expected = F.round(F.col("predicted") * F.col("chance"), DECIMALS)
    feed = (
        forecast(history, targets, ["location_id", "measure"], star.last_day())
        .groupBy(*keys)
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, expected)).alias(name)
                for name in COUNT_COLUMNS
            ]
        )
        .join(star.locations, "location_id")
        .select(
            F.col("full_date").cast("string").alias("observation_date"),
            *LOCATION_COLUMNS,
            *COUNT_COLUMNS
        )
    )
    written_feed = write_feed(feed, output or new_folder(spark, "forecast-feed"))
    return typed_counts(written_feed).fillna("", list(LOCATION_COLUMNS))
