"""Weekly model features for noisy daily time series.

Each log-transformed series is decomposed into day-of-week effects and a weekly level. Levels are
medians, so they are robust to reporting backlog spikes. They exclude negative values (corrections).
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.measures import median_of_sorted

# Number of week-over-week changes used as lag features, and the threshold for clipping them.
LOOKBACK_WEEKS = 3
MAX_LOG_CHANGE = 1.0
# Number of days at the end of a week used to capture the latest trend.
CLOSING_DAYS = 3
# Shrinkage prior for day-of-week effects, equivalent to this many extra weeks with zero effect.
WEEKDAY_PRIOR_WEEKS = 1


def build_weekly_features(
    daily_df: DataFrame,
    series_keys: Sequence[str],
    origin: Column,
    max_log_change: float = MAX_LOG_CHANGE,
) -> DataFrame:
    """Build one feature row per series and non-empty 7-day period, counting back from ``origin``.

    ``daily_df`` has one ``value`` per series and ``full_date``. No feature uses data from after its
    row's ``last_day``, so the output is safe for backtesting:

    - ``total``: the unadjusted weekly sum;
    - ``effects``: the day-of-week effects to date, ordered backward from ``last_day``;
    - ``level``: the median log value after removing those effects, null if all values are negative;
    - ``changes``: the level change within the week, then the week-over-week changes, newest first,
      each clipped to ``max_log_change``.
    """
    day_offset = F.col("age") % 7
    value = F.col("value")
    log_value = F.log1p(F.when(value >= 0, value))
    weekly_df = (
        daily_df.withColumn("age", F.datediff(origin, "full_date"))
        .where(F.col("age") >= 0)
        # Repartition by series once; this aggregation and all later windows reuse the shuffle.
        .repartition(*series_keys)
        .groupBy(*series_keys, F.date_add("full_date", day_offset).alias("last_day"))
        .agg(
            F.sum(value).alias("total"),
            F.avg(log_value).alias("mean_log"),
            F.array(
                *[F.max(F.when(day_offset == lag, log_value)) for lag in range(7)]
            ).alias("logs"),
        )
        .withColumn("day_number", F.unix_date("last_day"))
    )

    window = weekly_window(series_keys)
    weekday_effects = [
        F.zeroifnull(F.sum(residual).over(window))
        / (F.count(residual).over(window) + WEEKDAY_PRIOR_WEEKS)
        for residual in (F.col("logs")[lag] - F.col("mean_log") for lag in range(7))
    ]
    levels = [
        value_at_week_offset("level", -lag, series_keys)
        for lag in range(LOOKBACK_WEEKS + 1)
    ]
    changes = [
        newer - older
        for newer, older in pairwise([median_of_sorted("closing"), *levels])
    ]
    return (
        weekly_df.withColumn("effects", F.array(*weekday_effects))
        .withColumn(
            "adjusted", F.zip_with("logs", "effects", lambda log, effect: log - effect)
        )
        .withColumn("reported", F.sort_array(F.array_compact("adjusted")))
        .withColumn(
            "closing",
            F.sort_array(F.array_compact(F.slice("adjusted", 1, CLOSING_DAYS))),
        )
        .withColumn("level", median_of_sorted("reported"))
        .withColumn(
            "changes",
            F.array(*[clip_log_change(change, max_log_change) for change in changes]),
        )
        .select(
            *series_keys,
            "last_day",
            "day_number",
            "total",
            "effects",
            "level",
            "changes"
        )
    )


def weekly_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return an expanding window over each series' weeks, up to and including the current one."""
    return Window.partitionBy(*series_keys).orderBy("day_number")


def value_at_week_offset(
    column: str, offset: int, series_keys: Sequence[str]
) -> Column:
    """Return the column's value ``offset`` weeks from the current week, or null if that is missing."""
    return F.max(column).over(
        weekly_window(series_keys).rangeBetween(7 * offset, 7 * offset)
    )


def clip_log_change(change: Column, max_log_change: float = MAX_LOG_CHANGE) -> Column:
    """Clip a log difference to ``[-max_log_change, max_log_change]``, treating null as 0."""
    limit = F.lit(max_log_change)
    return F.greatest(F.least(F.zeroifnull(change), limit), -limit)
