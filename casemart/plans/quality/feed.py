"""Feed quality checks: rejected rows, missing values, duplicates and late-arriving reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_day
from casemart.functions.measures import sum_or_zero
from casemart.functions.values import nan_to_null
from casemart.operators.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    nullify_missing,
    get_valid_reports,
    rejection_reason,
    typed_counts,
    with_parsed_date,
)
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, REPORT_COLUMNS
from casemart.scratch import new_folder
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source

LATE_AFTER_DAYS = 3


def feed_rejects(
    spark: SparkSession,
    feed: Source,
    quarantine_path: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Write rejected rows to ``quarantine_path`` with their source values and rejection reason."""
    undated = with_parsed_date(read_feed(spark, feed, "row_id"), rules).where(
        F.isnull("full_date")
    )
    rejects = typed_counts(undated, strict=False).select(
        "row_id",
        rejection_reason(rules).alias("reason"),
        "observation_date",
        *LOCATION_COLUMNS,
        *[nan_to_null(F.col(column)).alias(column) for column in COUNT_COLUMNS],
    )
    quarantine_path = quarantine_path or new_folder(spark, "quarantine")
    rejects.write.parquet(quarantine_path)
    return spark.read.schema(rejects.schema).parquet(quarantine_path)


def feed_quality_by_delivery(
    spark: SparkSession, feed: Source, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Summarize valid rows, missing or negative values, and dropped cases per received date."""
    parsed = with_parsed_date(read_feed(spark, feed, "received_at"), rules)
    typed = typed_counts(nullify_missing(parsed, rules), strict=False)
    is_valid = F.isnotnull("full_date")
    return typed.groupBy(calendar_day("received_at").alias("received_date")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(is_valid & F.isnull("province_state")).alias("missing_province"),
        F.count_if(is_valid & F.isnull("country_region")).alias("missing_country"),
        F.count_if(is_valid & F.greatest(*map(F.isnull, COUNT_COLUMNS))).alias(
            "missing_counts"
        ),
        F.count_if(is_valid & (F.least(*COUNT_COLUMNS) < 0)).alias("negative_counts"),
        sum_or_zero(F.when(is_valid, F.col("confirmed"))).alias("kept_confirmed"),
        sum_or_zero(F.when(~is_valid, F.col("confirmed"))).alias("dropped_confirmed"),
    )


def dedupe_feed(spark: SparkSession, feed: Source) -> DataFrame:
    """Deduplicate cleaned reports, returning the lowest ``row_id`` and row count for each."""
    return (
        get_valid_reports(read_feed(spark, feed, "row_id"))
        .groupBy(*REPORT_COLUMNS)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select("row_id", *REPORT_COLUMNS, "copies")
    )


def reporting_delay(
    spark: SparkSession, feed: Source, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize reporting delay in days per country. Future-dated reports are counted separately.

    Quantiles are exact. They are computed from a histogram of delays, whose size is bounded by
    the date range regardless of a country's row count.
    """
    delay, row_count = F.col("delay"), F.col("count")
    delay_days = F.datediff(calendar_day("received_at"), "full_date")
    country_window = Window.partitionBy("country_region")
    non_future_count = F.when(delay.isNotNull(), row_count)
    histogram = (
        get_valid_reports(read_feed(spark, feed, "received_at"))
        .groupBy("country_region", F.when(delay_days >= 0, delay_days).alias("delay"))
        .count()
        .withColumn(
            "rows_so_far", F.sum(non_future_count).over(country_window.orderBy(delay))
        )
        .withColumn("all_rows", F.sum(non_future_count).over(country_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rows_so_far") * 100 >= F.col("all_rows") * percent, delay)
        )

    return histogram.groupBy("country_region").agg(
        sum_or_zero(non_future_count).alias("report_rows"),
        sum_or_zero(F.when(delay.isNull(), row_count)).alias("future_rows"),
        sum_or_zero(F.when(delay > late_after_days, row_count)).alias("late_rows"),
        (F.sum(delay * row_count) / F.sum(non_future_count)).alias("mean_delay"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )
