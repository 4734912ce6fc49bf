"""Incrementally maintain a country-by-day summary table without rescanning the fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.merging import sum_by_key
from casemart.operators.star import totals
from casemart.plans.loading.batches import (
    apply_batches,
    get_pending_batches,
    read_reports_for_batching,
)
from casemart.schemas import TOTAL_TYPES, Table
from casemart.scratch import materialize
from casemart.sources.store import Batch, Transaction, Snapshot
from casemart.sources.tables import Source
from casemart.sources.warehouse import Warehouse, apply_once, open_star

_SUMMARY_KEYS = ("country_region", "full_date")

COUNTRY_DAY_SUMMARY = Table(
    "country_day_summary",
    {
        "country_region": "string",
        "full_date": "date",
        "fact_rows": "bigint",
        **TOTAL_TYPES,
    },
    partition="year(full_date)",
)


def initialize_summary(
    spark: SparkSession, warehouse: Warehouse, summary_path: str
) -> bool:
    """Build the summary at ``summary_path`` from the warehouse, unless already initialised."""
    initial_totals = open_star(spark, warehouse).country_day_totals()
    return apply_once(
        initial_totals,
        summary_path,
        Batch("warehouse"),
        lambda change, rows: change.overwrite(COUNTRY_DAY_SUMMARY, rows),
    )


def refresh_summary(
    spark: SparkSession, feed: Source, feed_name: str, summary_path: str
) -> list[Batch]:
    """Merge a raw feed's unapplied rows into the summary in monthly batches."""
    return add_batches(
        get_pending_batches(
            read_reports_for_batching(spark, feed), feed_name, summary_path
        ),
        summary_path,
    )


def add_batches(batches: Mapping[Batch, DataFrame], summary_path: str) -> list[Batch]:
    """Merge batches of cleaned reports into the daily totals, applying each batch exactly once."""
    return apply_batches(batches, summary_path, _merge_reports)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """Read the summary table of fact counts and totals per country and day."""
    return Snapshot(spark, summary_path).read(COUNTRY_DAY_SUMMARY)


def _merge_reports(change: Transaction, reports: DataFrame) -> None:
    change.merge(
        COUNTRY_DAY_SUMMARY,
        materialize(totals(reports, *_SUMMARY_KEYS)),
        sum_by_key(_SUMMARY_KEYS),
    )
