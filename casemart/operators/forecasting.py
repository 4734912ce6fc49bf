"""Short-term forecasting for many daily time series at once.

Each series has its own level and day-of-week seasonality. A single regression, pooled over all
series, predicts growth from recent level changes: waves follow similar dynamics everywhere, and
an individual series is too short to estimate them.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.measures import linear_score
from casemart.operators.weekly_levels import (
    LOOKBACK_WEEKS,
    build_weekly_features,
    value_at_week_offset,
    weekly_window,
)
from casemart.scratch import materialize
from casemart.session import map_concurrently

RIDGE_PENALTY = 0.01
# Additional digits would only reflect floating-point summation order.
DECIMALS = 3
# Growth is modelled one and two weeks ahead, which limits how far a trend can be extrapolated.
MAX_HORIZON_DAYS = 14


def forecast(
    history: DataFrame, targets: DataFrame, series_keys: Sequence[str], origin: Column
) -> DataFrame:
    """Add ``predicted`` to ``targets``: the typical reported value on each ``full_date``.

    ``history`` has one ``value`` per series and ``full_date``; only days up to ``origin`` are used.
    Forecasts are non-negative, and a series without usable history gets 0. A target more than
    MAX_HORIZON_DAYS after ``origin`` fails the job. If a series stopped reporting before
    ``origin``, its last trend is extrapolated for that many days and its level then held constant.
    """
    level = F.col("level")
    weekly_features = materialize(
        build_weekly_features(history, series_keys, origin)
        .dropna(subset="level")
        .withColumns(
            {
                "is_latest": F.lead(level).over(weekly_window(series_keys)).isNull(),
                "has_past": value_at_week_offset(
                    "level", -LOOKBACK_WEEKS, series_keys
                ).isNotNull(),
                "growth_1": value_at_week_offset("level", 1, series_keys) - level,
                "growth_2": value_at_week_offset("level", 2, series_keys) - level,
            }
        )
    )
    one_week_growth, two_week_growth = map_concurrently(
        weekly_features.sparkSession,
        lambda label: _fit(weekly_features, label),
        ["growth_1", "growth_2"],
    )
    latest_week = weekly_features.where("is_latest").select(
        *series_keys,
        "last_day",
        "level",
        "effects",
        one_week_growth.alias("in_one"),
        two_week_growth.alias("in_two"),
    )

    # Each level is centred on the middle of its week. From there, growth follows a quadratic
    # through the one-week and two-week predictions.
    days_ahead = F.datediff("full_date", "last_day")
    weeks_ahead = (F.least(days_ahead, F.lit(MAX_HORIZON_DAYS)) + 3) / 7
    growth = (
        F.col("in_one") * weeks_ahead * (2 - weeks_ahead)
        + F.col("in_two") * weeks_ahead * (weeks_ahead - 1) / 2
    )
    weekday_effect = F.col("effects")[F.pmod(-days_ahead, F.lit(7))]
    predicted = F.when(
        F.datediff("full_date", origin) > MAX_HORIZON_DAYS,
        F.raise_error(f"Cannot forecast more than {MAX_HORIZON_DAYS} days ahead."),
    ).otherwise(F.greatest(F.expm1(level + growth + weekday_effect), F.lit(0.0)))
    forecasts = targets.join(latest_week, list(series_keys), "left")
    return forecasts.select(
        *targets.columns, F.round(predicted, DECIMALS).alias("predicted")
    )


def _fit(weekly_features: DataFrame, label: str) -> Column:
    """Fit a ridge regression of ``label`` on ``changes`` and return its prediction expression.

    The prediction is 0 if there is no training data. Training rows are weighted by level, since
    small counts are mostly noise.
    """
    training_df = weekly_features.where(
        F.col("has_past") & F.isnotnull(label) & (F.col("level") > 0)
    )
    if training_df.isEmpty():
        return F.lit(0.0)
    regression = LinearRegression(
        labelCol=label, weightCol="level", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(F.col("changes")))
    )
    return linear_score(F.col("changes"), model.coefficients, model.intercept)
