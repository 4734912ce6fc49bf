"""Repair a warehouse from staging after a failed totals reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.errors import CasemartError
from casemart.functions.measures import sum_or_zero
from casemart.operators.cleaning import as_reports
from casemart.operators.joins import lookup_join
from casemart.plans.loading.loader import prepare_facts
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.schemas import COUNT_COLUMNS, FACT_CASES, LOCATION_COLUMNS, TOTAL_COLUMNS
from casemart.scratch import materialize, new_folder, temporary_scope
from casemart.sources.feeds import read_staging
from casemart.sources.store import get_partition_values
from casemart.sources.tables import Source
from casemart.sources.warehouse import begin_transaction, copy_warehouse, open_star

_FACT_KEYS = ["location_id", "date_id"]
_CHANGE_COLUMNS = ["removed_rows", "added_rows"]

log = logging.getLogger(__name__)


def repair(
    spark: SparkSession, staging: Source, warehouse: str, change_log: str | None = None
) -> DataFrame:
    """Atomically apply the fewest deletes and inserts so each fact's row count matches staging.

    ``staging`` must contain the warehouse's full source data. Orphaned facts have no matching
    staged row, so they are deleted. Dimensions are append-only.

    Returns the change log written to the new folder ``change_log``: each affected fact with its
    ``removed_rows`` and ``added_rows``. Raises ``CasemartError`` if the totals still differ.
    """
    txn = begin_transaction(spark, warehouse)
    fact_columns = FACT_CASES.columns
    change_log = change_log or new_folder(spark, "repair-log")
    with temporary_scope():
        expected = materialize(
            prepare_facts(txn, as_reports(read_staging(spark, staging)))
        )
        differences = _diff_facts(txn.read(FACT_CASES), expected)
        differences.write.parquet(change_log)
        differences = spark.read.schema(differences.schema).parquet(change_log)

        # Replace all copies of an affected fact to avoid assigning row numbers to duplicates.
        def apply_corrections(stored: DataFrame) -> DataFrame:
            unchanged = lookup_join(stored, differences, fact_columns, "left_anti")
            return unchanged.unionByName(
                lookup_join(expected, differences, fact_columns, "left_semi")
            )

        txn.rewrite(
            FACT_CASES, get_partition_values(FACT_CASES, differences), apply_corrections
        )
        txn.commit()

    check = reconcile_totals(spark, warehouse, staging).first()
    message = f"Staging holds {check.source_total} cases, the warehouse {check.warehouse_total}."
    if not check.is_match:
        raise CasemartError(f"The totals still differ. {message}")
    log.info("The totals match. %s", message)
    return differences


def repair_warehouse(
    spark: SparkSession,
    dataset: str,
    copy: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Repair a copy of a dataset's warehouse from staging; return totals by location and day."""
    copy = copy_warehouse(spark, dataset, copy)
    changes = repair(spark, dataset, copy, change_log).select(
        *_FACT_KEYS, *_CHANGE_COLUMNS
    )
    star = open_star(spark, copy)
    metric_columns = [*_CHANGE_COLUMNS, "fact_rows", *TOTAL_COLUMNS]
    daily_totals = (
        star.facts.withColumnsRenamed(dict(zip(COUNT_COLUMNS, TOTAL_COLUMNS)))
        .withColumn("fact_rows", F.lit(1))
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(*_FACT_KEYS)
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
    )
    enriched = star.with_dates(daily_totals).join(star.locations, "location_id")
    return enriched.select(*LOCATION_COLUMNS, "full_date", *metric_columns)


def _diff_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    surplus = F.col("surplus")
    return (
        stored.withColumn("surplus", F.lit(1))
        .unionByName(expected.withColumn("surplus", F.lit(-1)))
        .groupBy(*FACT_CASES.columns)
        .agg(F.sum(surplus).alias("surplus"))
        .where(surplus != 0)
        .withColumn("removed_rows", F.greatest(surplus, F.lit(0)))
        .withColumn("added_rows", F.greatest(-surplus, F.lit(0)))
        .drop("surplus")
    )
