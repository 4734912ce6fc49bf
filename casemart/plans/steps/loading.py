"""Preview each step of loading a dataset's staged rows without modifying its warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_parts
from casemart.functions.measures import within_tolerance
from casemart.operators import dimensions
from casemart.operators.cleaning import as_reports
from casemart.operators.dimensions import DATES, LOCATIONS, Dimension
from casemart.plans.loading.batches import summarize_warehouse
from casemart.plans.loading.loader import extend_dimensions, load_staging, prepare_facts
from casemart.plans.quality.reconciliation import TOLERANCE, reconcile_by_country_date
from casemart.schemas import LOCATION_COLUMNS, REPORT_COLUMNS
from casemart.scratch import new_folder
from casemart.sources.csv_files import read_csv
from casemart.sources.feeds import STAGING_HEADERS, read_staging, write_staging
from casemart.sources.store import Transaction
from casemart.sources.tables import Source
from casemart.sources.warehouse import copy_warehouse, open_star


def staging_as_csv(
    spark: SparkSession, staging: Source, folder: str | None = None
) -> DataFrame:
    """Write staged rows to CSV with a header and read them back."""
    return write_staging(
        read_staging(spark, staging), folder or new_folder(spark, "staging")
    ).rows


def staged_texts(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Read a staging CSV as raw strings (``''`` for empty fields) to debug a failed load."""
    fields = [F.col(header).alias(name) for name, header in STAGING_HEADERS.items()]
    return (
        read_csv(spark, folder, delimiter, multi_line=True).select(*fields).fillna("")
    )


def loadable_reports(spark: SparkSession, staging: Source) -> DataFrame:
    """Select the staged columns used by the loader, renamed to match the warehouse schema."""
    return as_reports(read_staging(spark, staging)).select(*REPORT_COLUMNS, "suspected")


def staged_days(spark: SparkSession, staging: Source) -> DataFrame:
    """Count staged rows per date. Like a load, this fails on an unparseable date."""
    by_date = loadable_reports(spark, staging).groupBy("full_date")
    return by_date.agg(F.count("*").alias("staged_rows"))


def staged_calendar(spark: SparkSession, staging: Source) -> DataFrame:
    """Return the day, month and year that would be stored for each staged date."""
    calendar_df = staged_days(spark, staging).withColumns(calendar_parts("full_date"))
    return calendar_df.select("full_date", "day", "month", "year")


def staged_quarters(spark: SparkSession, staging: Source) -> DataFrame:
    """Count staged rows per calendar quarter."""
    calendar_df = staged_days(spark, staging).withColumns(calendar_parts("full_date"))
    return calendar_df.groupBy("year", "quarter").agg(
        F.sum("staged_rows").alias("staged_rows")
    )


def location_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Look up the existing location surrogate key for each staged row, or null if unmatched."""
    dimension_df = open_star(spark, dataset).locations
    keyed_df = dimensions.with_surrogate_key(
        loadable_reports(spark, dataset), LOCATIONS, dimension_df
    )
    return keyed_df.select(*REPORT_COLUMNS, "location_id")


def date_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Look up the existing date surrogate key for each staged row, or null if unmatched."""
    dimension_df = open_star(spark, dataset).dates
    keyed_df = dimensions.with_surrogate_key(
        loadable_reports(spark, dataset), DATES, dimension_df
    )
    return keyed_df.select(*REPORT_COLUMNS, "date_id")


def unseen_locations(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the staged locations missing from the dimension, with their row counts."""
    dimension_df = open_star(spark, dataset).locations
    unmatched_df = dimensions.unseen_keys(
        LOCATIONS, dimension_df, _read_staged_locations(spark, dataset)
    )
    return unmatched_df.select(*LOCATION_COLUMNS, F.col("count").alias("staged_rows"))


def next_location_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the members a load would add to the location dimension, with their surrogate keys."""
    dimension_df = open_star(spark, dataset).locations
    return dimensions.build_new_members(
        LOCATIONS, dimension_df, _read_staged_locations(spark, dataset)
    )


def locations_from_scratch(spark: SparkSession, staging: Source) -> DataFrame:
    """Build the location dimension for an initial load of the staged rows."""
    return _build_initial_dimension(spark, staging, LOCATIONS)


def dates_from_scratch(spark: SparkSession, staging: Source) -> DataFrame:
    """Build the date dimension for an initial load of the staged rows."""
    return _build_initial_dimension(spark, staging, DATES)


def next_facts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the fact rows that a load would append."""
    transaction = Transaction(spark, copy_warehouse(spark, dataset))
    return prepare_facts(transaction, loadable_reports(spark, dataset))


def facts_from_scratch(spark: SparkSession, staging: Source) -> DataFrame:
    """Load the staged rows into an empty warehouse and return its fact table."""
    warehouse = new_folder(spark, "warehouse")
    load_staging(spark, staging, warehouse)
    return open_star(spark, warehouse).facts


def size_after_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Load into a copy of the warehouse and return its dimension and fact row counts and totals."""
    warehouse_copy = copy_warehouse(spark, dataset)
    load_staging(spark, dataset, warehouse_copy)
    return summarize_warehouse(open_star(spark, warehouse_copy))


def days_that_disagree(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the dates whose staged and loaded confirmed totals fail reconciliation."""
    by_date = reconcile_by_country_date(spark, dataset).groupBy("full_date")
    differences_df = by_date.agg(F.sum("confirmed_difference").alias("difference"))
    return differences_df.where(~within_tolerance(F.col("difference"), TOLERANCE))


def _read_staged_locations(spark: SparkSession, staging: Source) -> DataFrame:
    return dimensions.extract_natural_keys(
        loadable_reports(spark, staging), [LOCATIONS]
    )[0]


def _build_initial_dimension(
    spark: SparkSession, staging: Source, dimension: Dimension
) -> DataFrame:
    transaction = Transaction(spark, new_folder(spark, "warehouse"))
    extend_dimensions(transaction, loadable_reports(spark, staging), [dimension])
    return transaction.read(dimension.table)
