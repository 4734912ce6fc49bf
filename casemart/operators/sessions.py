"""Gap-based sessionization of time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.measures import sum_columns


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing other columns.

    An interval can be a single instant or an existing session, so the result can be merged again.
    """
    measure_cols = [
        name for name in intervals_df.columns if name not in (*keys, start_col, end_col)
    ]
    gap_micros = max_gap // timedelta(microseconds=1)

    def merge_by(df: DataFrame, group_id: Column) -> DataFrame:
        grouped = df.withColumn("_group", group_id).groupBy(*keys, "_group")
        bounds = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
        return grouped.agg(*bounds, *sum_columns(*measure_cols)).select(
            *intervals_df.columns
        )

    # Intervals that start in the same max_gap-wide time bucket always share a session. Merging them
    # first is a plain aggregation, and leaves the window one row per bucket even for hot keys.
    buckets_df = merge_by(
        intervals_df, F.floor(_to_epoch_micros(start_col) / gap_micros)
    )

    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(_to_epoch_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_breaks", _to_epoch_micros(start_col) - prev_max_end > gap_micros
    )
    return merge_by(flagged_df, F.count_if("_breaks").over(window))


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since 1970, so that daylight saving time cannot affect gaps."""
    seconds = F.col(timestamp_col).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (seconds.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
