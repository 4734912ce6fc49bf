"""Predict each location's risk of a case surge in the following week."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import week_end, week_start
from casemart.functions.measures import linear_score
from casemart.operators.star import Star
from casemart.operators.weekly_levels import (
    clip_log_change,
    build_weekly_features,
    value_at_week_offset,
    weekly_window,
)
from casemart.plans.trends.locations import MIN_WEEKLY_CASES
from casemart.scratch import materialize
from casemart.sources.warehouse import Warehouse, open_star

SURGE_FACTOR = 1.25
RIDGE_PENALTY = 0.002

log = logging.getLogger(__name__)


def surge_risk(
    spark: SparkSession,
    warehouse: Warehouse,
    held_out_weeks: int = 4,
    min_cases: float = MIN_WEEKLY_CASES,
    factor: float = SURGE_FACTOR,
) -> DataFrame:
    """Score each holdout week's risk that the next week exceeds ``factor`` times its cases.

    A logistic regression is trained on all earlier weeks, so ``risk`` can be evaluated against
    the observed label ``surged``. Only weeks with at least ``min_cases`` are included.
    """
    star = open_star(spark, warehouse)
    weeks_back = F.datediff(week_start(star.last_day()), "week_start") / 7
    examples = materialize(
        _build_weekly_examples(star, factor)
        .withColumn("weeks_back", weeks_back)
        .where((F.col("weeks_back") > 0) & (F.col("confirmed") >= min_cases))
    ).withColumn("features", array_to_vector(F.col("signals")))
    is_holdout = F.col("weeks_back") <= held_out_weeks
    training = examples.where(~is_holdout)
    holdout = examples.where(is_holdout)

    if _has_both_classes(training):
        model = LogisticRegression(regParam=RIDGE_PENALTY).fit(_with_label(training))
        log_odds = linear_score(F.col("signals"), model.coefficients, model.intercept)
    else:
        log.warning(
            "The earlier weeks do not show both outcomes, so every risk is one half."
        )
        log_odds = F.lit(0.0)

    risk = 1 / (1 + F.exp(-log_odds))
    scored = holdout.select(
        "location_id", "week_start", "confirmed", "surged", risk.alias("risk")
    )
    log.info("Held-out area under the ROC curve: %s.", area_under_curve(scored))
    return scored


def area_under_curve(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk``, or None if either class is absent."""
    if not _has_both_classes(scored):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(_with_label(scored))


def _build_weekly_examples(star: Star, factor: float) -> DataFrame:
    """Build labelled examples per location and week, with ``signals`` known by the week's end."""
    series_keys = ["location_id"]
    daily = star.daily_confirmed().withColumnRenamed("confirmed", "value")
    total = F.col("total")
    # A total inflated by a backlog is harder to exceed; one with missing days is easier.
    relative_excess = F.col("excess") - F.avg("excess").over(weekly_window(series_keys))
    return (
        build_weekly_features(daily, series_keys, origin=week_end(star.last_day()))
        .withColumn("excess", F.log1p(F.when(total >= 0, total)) - F.col("level"))
        .select(
            "location_id",
            week_start("last_day").alias("week_start"),
            total.alias("confirmed"),
            (
                F.zeroifnull(value_at_week_offset("total", 1, series_keys))
                > factor * total
            ).alias("surged"),
            F.array_append("changes", clip_log_change(relative_excess)).alias(
                "signals"
            ),
        )
    )


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", F.col("surged").cast("double"))


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.bool_or("surged") & ~F.bool_and("surged")).first()[0])
