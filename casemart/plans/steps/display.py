"""Per-country metrics alongside their formatted dashboard values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.display import (
    format_counts,
    format_percent,
    title_text,
    truncate_toward_zero,
)
from casemart.plans.steps.reporting import (
    country_sums,
    distinct_countries,
    fatality_rates,
)
from casemart.schemas import TOTAL_COLUMNS
from casemart.sources.warehouse import Warehouse


def whole_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return country totals, truncated toward zero after aggregation."""
    truncated_totals = [
        truncate_toward_zero(F.col(column)).cast("bigint").alias(column)
        for column in TOTAL_COLUMNS
    ]
    return country_sums(spark, warehouse).select("country_region", *truncated_totals)


def total_texts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Format country totals with commas as thousands separators."""
    return country_sums(spark, warehouse).select("*", *format_counts())


def rate_texts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Format fatality rates as percentages with two decimal places."""
    formatted_rate = format_percent(F.col("fatality_rate"), decimals=2)
    return fatality_rates(spark, warehouse).withColumn(
        "fatality_rate_text", formatted_rate
    )


def country_titles(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Format country names as uppercase titles."""
    return distinct_countries(spark, warehouse).withColumn(
        "title", title_text("country_region")
    )
