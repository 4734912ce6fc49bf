"""Pre-load steps: upsert a single dimension and look up a feed's existing surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.cleaning import get_valid_reports
from casemart.operators.dimensions import (
    DATES,
    LOCATIONS,
    Dimension,
    with_is_new,
    with_surrogate_key,
)
from casemart.operators.joins import lookup_join
from casemart.plans.loading.loader import extend_dimensions
from casemart.scratch import materialize
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source
from casemart.sources.warehouse import (
    Warehouse,
    begin_transaction,
    copy_warehouse,
    open_star,
)


def upsert_dimension(
    spark: SparkSession, feed: Source, warehouse: str, dimension: Dimension
) -> DataFrame:
    """Insert the feed's new dimension members and return all members with an ``is_new`` flag."""
    txn = begin_transaction(spark, warehouse)
    existing_members = txn.read(dimension.table)
    extend_dimensions(txn, get_valid_reports(read_feed(spark, feed)), [dimension])
    txn.commit()
    return with_is_new(dimension, existing_members, txn.read(dimension.table))


def location_dimension_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Insert new locations from a dataset's feed into a copy of its location dimension."""
    copy_path = copy_warehouse(spark, dataset, tables=[LOCATIONS.table])
    return upsert_dimension(spark, dataset, copy_path, LOCATIONS)


def date_dimension_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Insert only the new dates present in a dataset's feed into a copy of its date dimension."""
    copy_path = copy_warehouse(spark, dataset, tables=[DATES.table])
    return upsert_dimension(spark, dataset, copy_path, DATES)


def lookup_warehouse_keys(
    spark: SparkSession, warehouse: Warehouse, feed: Source | None = None
) -> DataFrame:
    """Return each valid feed row's existing surrogate keys and whether that key pair has facts.

    Read-only. ``feed`` defaults to the feed in the warehouse's dataset folder.
    """
    star = open_star(spark, warehouse)
    reports = get_valid_reports(
        read_feed(spark, warehouse if feed is None else feed, "row_id")
    )
    join_keys = [LOCATIONS.key, DATES.key]
    keyed = with_surrogate_key(
        with_surrogate_key(reports, LOCATIONS, star.locations), DATES, star.dates
    )
    keyed = materialize(keyed.select("row_id", *join_keys))

    # Most rows in a new feed have new dates and cannot match a fact, so exclude them from the join.
    has_both_keys = F.isnotnull(LOCATIONS.key) & F.isnotnull(DATES.key)
    loaded_keys = (
        star.facts.select(*join_keys)
        .distinct()
        .withColumn("already_loaded", F.lit(True))
    )
    flagged = lookup_join(keyed.where(has_both_keys), loaded_keys, join_keys, "left")
    return (
        keyed.where(~has_both_keys)
        .unionByName(flagged, allowMissingColumns=True)
        .fillna(False)
    )
