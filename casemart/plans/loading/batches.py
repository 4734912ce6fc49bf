"""Incremental feed loading in monthly batches, so that an interruption loses at most one batch.

The target records each loaded ``row_id`` in the same commit as the rows. Loads are therefore
idempotent: a feed can be reloaded at any time, however it has grown, and only new rows are applied.
Feeds that share a target must have distinct names.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.bitmaps import bit_mask, block_index
from casemart.functions.dates import calendar_day, month_label
from casemart.functions.values import fail_if_null
from casemart.operators.cleaning import get_valid_reports
from casemart.operators.joins import lookup_join
from casemart.operators.star import Star
from casemart.plans.loading.loader import load_reports
from casemart.schemas import APPLIED_ROWS, REPORT_COLUMNS
from casemart.scratch import materialize, new_folder, split
from casemart.sources.feeds import read_feed
from casemart.sources.store import Batch, Snapshot
from casemart.sources.tables import Source
from casemart.sources.warehouse import (
    ApplyFn,
    AnyTransaction,
    Target,
    apply_once,
    begin_transaction,
)

# Required to distinguish new rows from rows that have already been applied.
_BATCHING_COLUMNS = ("row_id", "received_at")


def get_pending_batches(
    df: DataFrame, feed_name: str, target: Target
) -> dict[Batch, DataFrame]:
    """Return the rows not yet in ``target``, batched by ``received_at`` month, oldest first."""
    txn = begin_transaction(df.sparkSession, target)
    pending_df = filter_unapplied_rows(txn, df, feed_name)
    dfs_by_month = split(pending_df, month_label(calendar_day("received_at")))
    applied_batches = txn.batches()
    sources = (f"{feed_name}/{month}" for month in dfs_by_month)
    batch_ids = (
        Batch(source, applied_batches.get(source, 0) + 1) for source in sources
    )
    return dict(zip(batch_ids, dfs_by_month.values(), strict=True))


def filter_unapplied_rows(
    txn: AnyTransaction, df: DataFrame, feed_name: str
) -> DataFrame:
    """Return the rows whose IDs are not yet recorded as applied for this feed.

    IDs are compared as bitmaps, so the full rows are joined only to the blocks that have new IDs.
    """
    applied_df = txn.read(APPLIED_ROWS).where(F.col("feed_name") == feed_name)
    if applied_df.isEmpty():
        return df
    applied_bitmaps_df = applied_df.groupBy("row_block").agg(
        F.bit_or("row_bits").alias("held")
    )
    new_bits = F.col("row_bits").bitwiseAND(F.bitwise_not(F.zeroifnull("held")))
    new_bitmaps_df = materialize(
        _build_row_id_bitmaps(df)
        .join(applied_bitmaps_df, "row_block", "left")
        .select("row_block", new_bits.alias("row_bits"))
        .where(F.col("row_bits") != 0)
    )
    joined_df = lookup_join(
        df.withColumn("row_block", block_index("row_id")), new_bitmaps_df, ["row_block"]
    )
    return joined_df.where(
        F.col("row_bits").bitwiseAND(bit_mask("row_id")) != 0
    ).select(*df.columns)


def mark_rows_applied(txn: AnyTransaction, df: DataFrame, feed_name: str) -> None:
    """Record the rows' IDs as applied for this feed, as part of ``txn``."""
    txn.append(
        APPLIED_ROWS,
        _build_row_id_bitmaps(df).withColumn("feed_name", F.lit(feed_name)),
    )


def read_reports_for_batching(spark: SparkSession, feed: Source) -> DataFrame:
    """Read a raw feed and return its cleaned reports with the columns needed for batching."""
    reports_df = get_valid_reports(read_feed(spark, feed, *_BATCHING_COLUMNS))
    batching_cols = [
        fail_if_null(F.col(name), F.lit(""), name).alias(name)
        for name in _BATCHING_COLUMNS
    ]
    return reports_df.select(*batching_cols, *REPORT_COLUMNS, "suspected")


def apply_batches(
    batches: Mapping[Batch, DataFrame], target: Target, apply_fn: ApplyFn
) -> list[Batch]:
    """Commit each batch in turn, skipping any already in the target, and return those committed."""

    def apply_and_record(
        batch: Batch, txn: AnyTransaction, batch_df: DataFrame
    ) -> None:
        apply_fn(txn, batch_df)
        mark_rows_applied(txn, batch_df, feed_name=batch.source.rpartition("/")[0])

    return [
        batch
        for batch, batch_df in batches.items()
        if apply_once(batch_df, target, batch, partial(apply_and_record, batch))
    ]


def load_in_batches(
    spark: SparkSession, feed: Source, feed_name: str, warehouse: Target
) -> list[Batch]:
    """Load a feed with one commit per month. Rerun it to resume after an interruption."""
    batches = get_pending_batches(
        read_reports_for_batching(spark, feed), feed_name, warehouse
    )
    return apply_batches(batches, warehouse, load_reports)


def summarize_warehouse(star: Star) -> DataFrame:
    """Return one row with the location, date and fact row counts and the three totals."""
    location_count = star.locations.agg(F.count("*")).scalar().alias("locations")
    date_count = star.dates.agg(F.count("*")).scalar().alias("dates")
    return star.totals_by().select(location_count, date_count, "*").fillna(0)


def etl_restart_after_stop(spark: SparkSession, feed: Source) -> DataFrame:
    """Simulate an interrupted load to verify recovery on the cluster's own storage.

    Loads a scratch warehouse, writes the last batch without committing it, then restarts the load.
    The ``stopped`` and ``restarted`` rows show the state visible to readers at each point.
    """
    warehouse = new_folder(spark, "restart-drill")

    def summarize_snapshot(stage: str) -> DataFrame:
        summary_df = summarize_warehouse(Star(Snapshot(spark, warehouse).read))
        return summary_df.select(F.lit(stage).alias("stage"), "*")

    batches = get_pending_batches(
        read_reports_for_batching(spark, feed), "drill", warehouse
    )
    if batches:
        _, last_batch_df = batches.popitem()
        apply_batches(batches, warehouse, load_reports)
        load_reports(begin_transaction(spark, warehouse), last_batch_df)
    stopped_df = summarize_snapshot("stopped")

    load_in_batches(spark, feed, "drill", warehouse)
    return stopped_df.unionByName(summarize_snapshot("restarted"))


def _build_row_id_bitmaps(df: DataFrame) -> DataFrame:
    by_block = df.groupBy(block_index("row_id").alias("row_block"))
    return by_block.agg(F.bit_or(bit_mask("row_id")).alias("row_bits"))
