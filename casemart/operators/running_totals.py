"""Cleaning and deduplication of cumulative feeds, where offices republish revised daily counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.cleaning import STANDARD_RULES
from casemart.schemas import COUNT_COLUMNS

# Records are compared on these columns, in this order; the greatest is the latest.
RECENCY_COLUMNS = ("report_date", "received_at", "row_id")


def clean_cumulative_feed(feed_df: DataFrame) -> DataFrame:
    """Drop records without a report date and fill null location names with warehouse defaults."""
    defaults = {"province_state": STANDARD_RULES.unknown_province, "country_region": ""}
    return feed_df.dropna(subset="report_date").fillna(defaults)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest record for each key, plus any ``extra_aggs`` over all of its records.

    Using an aggregation instead of a window reduces hot keys before the shuffle, gives the same
    result in any merge order, and also works on streaming DataFrames.
    """
    latest = F.max(
        F.struct(
            *[name for name in RECENCY_COLUMNS if name not in keys], *COUNT_COLUMNS
        )
    )
    grouped_df = df.groupBy(*keys).agg(latest.alias("_newest"), *extra_aggs)
    return grouped_df.select("*", "_newest.*").drop("_newest")
