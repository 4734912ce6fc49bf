"""Apply each cleaning rule to the raw feed in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_day
from casemart.operators import cleaning
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source


def typed_feed(spark: SparkSession, feed: Source) -> DataFrame:
    """Return all raw rows with dates as strings, counts as doubles and missing values as null."""
    typed = cleaning.typed_counts(cleaning.nullify_missing(read_feed(spark, feed)))
    return typed.select(
        F.col("observation_date").cast("string"), *LOCATION_COLUMNS, *COUNT_COLUMNS
    )


def without_sentinel_dates(spark: SparkSession, feed: Source) -> DataFrame:
    """Drop rows with sentinel dates. Rows with missing or unparseable dates are kept."""
    return cleaning.drop_sentinel_dates(read_feed(spark, feed)).select(
        "row_id", "observation_date"
    )


def date_readings(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each distinct date string with its row count and parsed date (null if invalid)."""
    date_counts = (
        read_feed(spark, feed)
        .groupBy("observation_date")
        .agg(F.count("*").alias("raw_rows"))
    )
    return cleaning.with_parsed_date(date_counts)


def dated_rows(spark: SparkSession, feed: Source) -> DataFrame:
    """Return the ID and parsed date of each row that passes cleaning."""
    valid_rows = cleaning.drop_undated(
        cleaning.with_parsed_date(read_feed(spark, feed))
    )
    return valid_rows.select("row_id", "full_date")


def receipt_days(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each row's received date, which identifies its daily delivery."""
    received_date = calendar_day("received_at").alias("received_date")
    return read_feed(spark, feed).select("row_id", received_date)


def filled_provinces(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each row's province, with missing values filled with the default."""
    filled = cleaning.fill_province(cleaning.nullify_missing(read_feed(spark, feed)))
    return filled.select("row_id", "province_state")


def filled_counts(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each row's counts, with missing values filled with 0."""
    filled = cleaning.fill_counts(cleaning.nullify_missing(read_feed(spark, feed)))
    return filled.select("row_id", *COUNT_COLUMNS)


def suspected_counts(spark: SparkSession, feed: Source) -> DataFrame:
    """Return the suspected case count assigned to each row."""
    return cleaning.with_suspected(read_feed(spark, feed)).select("row_id", "suspected")


def renamed_feed(spark: SparkSession, feed: Source) -> DataFrame:
    """Return each row's date and location using the staging column names."""
    renamed = cleaning.to_staging_names(
        cleaning.with_parsed_date(read_feed(spark, feed))
    )
    return renamed.select("row_id", "last_update", "province_state", "country")


def valid_row_count(spark: SparkSession, feed: Source) -> DataFrame:
    """Count the rows that pass cleaning, without writing them to staging."""
    return cleaning.clean_feed(read_feed(spark, feed)).agg(
        F.count("*").alias("valid_rows")
    )
