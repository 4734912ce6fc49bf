"""Audit the star schema for constraint violations and other data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.measures import sum_columns
from casemart.schemas import COUNT_COLUMNS, FACT_CASES
from casemart.scratch import materialize
from casemart.sources.warehouse import Warehouse, open_star

_FACT_KEYS = ("location_id", "date_id")


def warehouse_audit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the number of findings per check: orphaned foreign keys, unused dimension members,
    duplicate facts, negative counts, facts with a blank country, and gaps in the date dimension.
    """
    star = open_star(spark, warehouse)
    fact_counts = materialize(_count_facts_by_key(star.facts))
    num_facts = F.col("facts")

    by_location = fact_counts.dropna(subset="location_id").join(
        star.locations, "location_id", "full"
    )
    location_checks = by_location.agg(
        F.sum(F.when(F.isnull("country_region"), num_facts)).alias(
            "facts_without_location"
        ),
        F.count_if(num_facts.isNull()).alias("unused_locations"),
        F.sum(F.when(F.col("country_region") == "", num_facts)).alias(
            "blank_country_facts"
        ),
    )

    by_date = fact_counts.dropna(subset="date_id").join(star.dates, "date_id", "full")
    days_spanned = F.datediff(F.max("full_date"), F.min("full_date")) + 1
    date_checks = by_date.agg(
        F.sum(F.when(F.isnull("full_date"), num_facts)).alias("facts_without_date"),
        F.count_if(num_facts.isNull()).alias("unused_dates"),
        (days_spanned - F.count("full_date")).alias("calendar_holes"),
        *sum_columns("repeated_location_days", "repeated_facts", "negative_facts"),
    )
    return _unpivot_checks(location_checks).unionByName(_unpivot_checks(date_checks))


def _count_facts_by_key(facts: DataFrame) -> DataFrame:
    """Count facts per location key and per date key in a single scan."""
    row_count = F.col("count")
    return (
        facts.groupBy(*FACT_CASES.columns)
        .count()
        .groupBy(*_FACT_KEYS)
        .agg(
            F.sum(row_count).alias("facts"),
            F.sum(row_count - 1).alias("repeated_facts"),
            F.sum(F.when(F.least(*COUNT_COLUMNS) < 0, row_count)).alias(
                "negative_facts"
            ),
        )
        .groupingSets([[key] for key in _FACT_KEYS], *_FACT_KEYS)
        .agg(
            F.count_if(F.col("facts") > 1).alias("repeated_location_days"),
            *sum_columns("facts", "repeated_facts", "negative_facts"),
        )
    )


def _unpivot_checks(checks: DataFrame) -> DataFrame:
    return checks.fillna(0).unpivot([], checks.columns, "check_name", "findings")
