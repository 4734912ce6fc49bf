"""Reconcile staging with the warehouse: in total, by country and date, and row by row.

Each job takes the warehouse and ``staging``, a table or a CSV with a header. If omitted, staging
is read from the warehouse's dataset directory. Differences are staging minus warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.measures import sum_or_zero, within_tolerance
from casemart.operators.cleaning import as_reports
from casemart.schemas import COUNT_COLUMNS, REPORT_COLUMNS
from casemart.sources.feeds import read_staging
from casemart.sources.tables import Source
from casemart.sources.warehouse import Warehouse, open_star

# Counts can be fractional, so totals match if they differ by less than one case.
TOLERANCE = 1


def reconcile_totals(
    spark: SparkSession,
    warehouse: Warehouse,
    staging: Source | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare total confirmed cases in staging and across all facts. An empty side sums to 0."""
    facts = open_star(spark, warehouse).facts
    combined = _union_staged_and_loaded(
        _read_staged_reports(spark, warehouse, staging), facts, "confirmed"
    )
    is_staged = F.col("staged")
    confirmed = F.col("confirmed")
    difference = F.col("source_total") - F.col("warehouse_total")
    return combined.agg(
        sum_or_zero(F.when(is_staged, confirmed)).alias("source_total"),
        sum_or_zero(F.when(~is_staged, confirmed)).alias("warehouse_total"),
    ).withColumns(
        {"difference": difference, "is_match": within_tolerance(difference, tolerance)}
    )


def reconcile_by_country_date(
    spark: SparkSession,
    warehouse: Warehouse,
    staging: Source | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare row counts and measure totals for each country and date found on either side."""
    is_staged = F.col("staged")
    differences = {
        f"{column}_difference": F.sum(
            F.when(is_staged, F.col(column)).otherwise(-F.col(column))
        )
        for column in COUNT_COLUMNS
    }
    combined = _read_staged_and_loaded(spark, warehouse, staging)
    comparison = combined.groupBy("country_region", "full_date").agg(
        F.count_if(is_staged).alias("source_rows"),
        F.count_if(~is_staged).alias("warehouse_rows"),
        *[difference.alias(name) for name, difference in differences.items()],
    )
    row_counts_match = F.col("source_rows") == F.col("warehouse_rows")
    totals_match = within_tolerance(F.greatest(*map(F.abs, differences)), tolerance)
    return comparison.withColumn("is_match", row_counts_match & totals_match)


def reconcile_rows(
    spark: SparkSession, warehouse: Warehouse, staging: Source | None = None
) -> DataFrame:
    """Return reports with mismatched row counts, indicating missing, duplicate or modified rows."""
    is_staged = F.col("staged")
    return (
        _read_staged_and_loaded(spark, warehouse, staging)
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count_if(is_staged).alias("source_copies"),
            F.count_if(~is_staged).alias("warehouse_copies"),
        )
        .where(F.col("source_copies") != F.col("warehouse_copies"))
    )


def _read_staged_and_loaded(
    spark: SparkSession, warehouse: Warehouse, staging: Source | None
) -> DataFrame:
    loaded = open_star(spark, warehouse).flat_facts()
    return _union_staged_and_loaded(
        _read_staged_reports(spark, warehouse, staging), loaded, *REPORT_COLUMNS
    )


def _read_staged_reports(
    spark: SparkSession, warehouse: Warehouse, staging: Source | None
) -> DataFrame:
    return as_reports(read_staging(spark, warehouse if staging is None else staging))


def _union_staged_and_loaded(
    staged: DataFrame, loaded: DataFrame, *columns: str
) -> DataFrame:
    """Union both sides with a ``staged`` flag so one aggregation compares them without a join."""
    return staged.select(*columns, F.lit(True).alias("staged")).unionByName(
        loaded.select(*columns, F.lit(False).alias("staged"))
    )
