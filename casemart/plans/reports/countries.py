"""Country lookups: the selection list and per-country metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.display import (
    format_counts,
    format_percent,
    thousands_text,
    title_text,
)
from casemart.functions.measures import fatality_rate, percent, recovery_rate
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import with_position
from casemart.schemas import TOTAL_COLUMNS
from casemart.scratch import checkpoint, materialize
from casemart.sources.warehouse import Warehouse, open_star


def country_list(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return all countries, including those without facts, numbered in name order."""
    return with_position(open_star(spark, warehouse).countries(), ["country_region"])


def country_summary(
    spark: SparkSession, warehouse: Warehouse, country: str | None = None
) -> DataFrame:
    """Return a country's totals and recovery rate, or no rows if it has no facts.

    ``country`` must match exactly and defaults to the first country in :func:`country_list`.
    """
    totals = open_star(spark, warehouse).in_country(country).country_totals()
    return totals.withColumn("recovery_rate", recovery_rate())


def with_deaths_share(country_totals: DataFrame) -> DataFrame:
    totals = checkpoint(country_totals)
    global_deaths = totals.agg(F.sum("total_deaths")).scalar()
    return totals.withColumn(
        "deaths_share", percent(F.col("total_deaths"), global_deaths)
    )


def country_scorecards(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Precompute all country scorecards so that a front end does not need a query per lookup."""
    return with_deaths_share(open_star(spark, warehouse).country_totals()).select(
        "country_region",
        *TOTAL_COLUMNS,
        fatality_rate().alias("fatality_rate"),
        recovery_rate().alias("recovery_rate"),
        title_text("country_region").alias("title"),
        thousands_text(F.col("total_confirmed")).alias("confirmed_text"),
        format_percent(recovery_rate(), decimals=2).alias("recovery_rate_text"),
        format_percent(F.col("deaths_share"), decimals=1).alias("deaths_share_text"),
    )


def answer_choices(
    spark: SparkSession, warehouse: Warehouse, choices: DataFrame
) -> DataFrame:
    """Look up the scorecard for each ``choice``, a :func:`country_list` position given as a string.

    ``status`` is ``ok``, ``no_data``, ``out_of_range`` or ``not_a_number``; invalid choices return
    a row rather than raising. Only ``ok`` rows have a title and metrics.
    """
    star = open_star(spark, warehouse)
    scorecards = star.country_totals().select(
        "country_region",
        title_text("country_region").alias("title"),
        *format_counts(),
        format_percent(recovery_rate(), decimals=2).alias("recovery_rate_text"),
    )
    country_lookup = materialize(
        country_list(spark, star).join(scorecards, "country_region", "left")
    )

    choice = F.col("choice")
    is_number = F.coalesce(choice.rlike(r"^[0-9]+\z"), F.lit(False))
    parsed_choices = choices.select(
        choice, F.when(is_number, choice.try_cast("int")).alias("position")
    )
    status = (
        F.when(~is_number, "not_a_number")
        .when(F.isnull("country_region"), "out_of_range")
        .when(F.isnull("title"), "no_data")
        .otherwise("ok")
    )
    results = lookup_join(parsed_choices, country_lookup, ["position"], "left")
    return results.select("choice", status.alias("status"), *scorecards.columns)
