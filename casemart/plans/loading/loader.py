"""Load reports into the star schema: insert new dimension members and append facts.

Facts are never deduplicated, so a load is idempotent only if it specifies a batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.bitmaps import bit_mask, block_index
from casemart.functions.measures import sum_counts, sum_columns
from casemart.operators.cleaning import STANDARD_RULES, CleaningRules, as_reports
from casemart.operators.dimensions import (
    DATES,
    LOCATIONS,
    ROW_ORDER_COLUMNS,
    Dimension,
    build_facts,
    build_new_members,
    extract_natural_keys,
    with_is_new,
)
from casemart.plans.loading.staging import stage_feed
from casemart.schemas import (
    COUNT_COLUMNS,
    FACT_CASES,
    LOCATION_COLUMNS,
    STAGED_FEED,
    TOTAL_COLUMNS,
)
from casemart.scratch import computed_once
from casemart.session import map_concurrently
from casemart.sources.feeds import Staging, read_staging
from casemart.sources.store import Batch
from casemart.sources.tables import Source
from casemart.sources.warehouse import (
    AnyTransaction,
    Target,
    apply_once,
    copy_warehouse,
    new_warehouse,
    open_star,
)


def extend_dimensions(
    change: AnyTransaction, reports: DataFrame, dimensions: Sequence[Dimension]
) -> list[DataFrame]:
    """Append new members from ``reports`` and return the natural keys extracted per dimension."""

    def append_new_members(pair: tuple[Dimension, DataFrame]) -> None:
        dimension, keys = pair
        members = change.read(dimension.table)
        change.append(dimension.table, build_new_members(dimension, members, keys))

    natural_keys = extract_natural_keys(reports, dimensions)
    map_concurrently(
        change.spark, append_new_members, zip(dimensions, natural_keys, strict=True)
    )
    return natural_keys


def prepare_facts(change: AnyTransaction, reports: DataFrame) -> DataFrame:
    """Extend both dimensions and build fact rows using the stored surrogate keys."""
    natural_keys = extend_dimensions(change, reports, [LOCATIONS, DATES])
    return build_facts(
        reports, change.read(LOCATIONS.table), change.read(DATES.table), *natural_keys
    )


def load_reports(change: AnyTransaction, reports: DataFrame) -> None:
    """Append one fact per report in ``change``. Reads the reports for dimensions, then facts."""
    change.append(FACT_CASES, prepare_facts(change, reports))


def load_staging(
    spark: SparkSession, staging: Source, warehouse: Target, batch: Batch | None = None
) -> bool:
    """Load staged rows into a new or existing warehouse, committing all three tables atomically.

    Returns False and skips the load if ``batch`` has already been applied.
    """
    return apply_once(
        as_reports(read_staging(spark, staging)), warehouse, batch, load_reports
    )


def run_etl(
    spark: SparkSession,
    feed: Source,
    staging: str | None,
    warehouse: Target,
    rules: CleaningRules = STANDARD_RULES,
    batch: Batch | None = None,
) -> Staging:
    """Clean ``feed`` into ``staging``, then load ``warehouse`` with one scan of the staged files.

    Within a ``temporary_scope``, the returned ``parsed_rows`` reuse the result of that scan.
    """
    staged = stage_feed(spark, feed, staging, rules)
    row_order = [name for name in ROW_ORDER_COLUMNS if name in staged.rows.columns]
    with computed_once(staged.rows.select(*row_order, *STAGED_FEED.columns)) as rows:
        apply_once(as_reports(rows), warehouse, batch, load_reports)
    return staged._replace(parsed_rows=rows)


def etl_initial_load(
    spark: SparkSession,
    feed: Source,
    staging: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build a new warehouse from a raw feed and return the facts joined to their dimensions."""
    warehouse = new_warehouse(spark, warehouse)
    run_etl(spark, feed, staging, warehouse)
    date_columns = ["full_date", "day", "month", "year", "quarter"]
    flat_facts = open_star(spark, warehouse).flat_facts()
    return flat_facts.select(
        "location_id",
        "date_id",
        *LOCATION_COLUMNS,
        *date_columns,
        *COUNT_COLUMNS,
        "suspected"
    )


def etl_incremental_load(
    spark: SparkSession,
    dataset: str,
    staging: str | None = None,
    copy: str | None = None,
) -> DataFrame:
    """Load a dataset's raw feed into a copy of its warehouse; return totals by location and day."""
    copy = copy_warehouse(spark, dataset, copy)
    run_etl(spark, dataset, staging, copy)
    star = open_star(spark, copy)
    daily_totals = star.totals_by("location_id", "date_id")
    enriched = star.with_dates(daily_totals).join(star.locations, "location_id")
    return enriched.select(
        "location_id",
        "date_id",
        *LOCATION_COLUMNS,
        "full_date",
        "fact_rows",
        *TOTAL_COLUMNS
    )


def load_staged_feed(
    spark: SparkSession, dataset: str, copy: str | None = None
) -> DataFrame:
    """Load a dataset's staged rows into a copy of its warehouse; return totals by location."""
    copy = copy_warehouse(spark, dataset, copy)
    before = open_star(spark, copy)
    load_staging(spark, dataset, copy)
    after = open_star(spark, copy)

    # Count distinct days with a bitmap, reducing to one row per location and block pre-shuffle.
    day_bitmap = F.bit_or(bit_mask("date_id")).alias("days")
    location_totals = (
        after.facts.groupBy("location_id", block_index("date_id"))
        .agg(day_bitmap, F.count("*").alias("fact_rows"), *sum_counts())
        .groupBy("location_id")
        .agg(
            F.sum(F.bit_count("days")).alias("fact_days"),
            *sum_columns("fact_rows", *TOTAL_COLUMNS)
        )
    )
    metric_columns = ["fact_rows", "fact_days", *TOTAL_COLUMNS]
    return (
        with_is_new(LOCATIONS, before.locations, after.locations)
        .join(location_totals, "location_id", "left")
        .fillna(0, metric_columns)
        .select(*LOCATION_COLUMNS, "location_id", "is_new", *metric_columns)
    )
