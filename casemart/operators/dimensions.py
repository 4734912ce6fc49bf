"""Insert-only dimensions with gap-free surrogate keys, and the facts that reference them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_parts
from casemart.operators.joins import with_hash_join_hint, fits_in_one_task, lookup_join
from casemart.operators.ranking import number_rows
from casemart.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    FACT_CASES,
    LOCATION_COLUMNS,
    REPORT_COLUMNS,
    Table,
)
from casemart.scratch import materialize

# Names of a feed's optional row-order column in table and CSV sources, respectively.
ROW_ORDER_COLUMNS = ("row_id", "RowId")


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its surrogate and natural keys, and attributes derived from the latter."""

    table: Table
    key: str
    natural_key: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]] = dict


LOCATIONS = Dimension(DIM_LOCATION, "location_id", LOCATION_COLUMNS)
DATES = Dimension(
    DIM_DATE, "date_id", ("full_date",), lambda: calendar_parts("full_date")
)


def select_load_columns(reports: DataFrame) -> DataFrame:
    """Prune reports to the columns a load needs before they are stored or shuffled."""
    load_columns = (*ROW_ORDER_COLUMNS, *REPORT_COLUMNS, "suspected")
    return reports.select(*[name for name in load_columns if name in reports.columns])


def extract_natural_keys(
    reports: DataFrame, dimensions: Sequence[Dimension]
) -> list[DataFrame]:
    """Extract the distinct natural keys for every dimension in a single pass over ``reports``.

    ``count`` is a key's row count. ``first_seen`` is its first position in the feed, or null if
    the feed has no row-order column.
    """
    order_columns = [name for name in ROW_ORDER_COLUMNS if name in reports.columns]
    position = F.col(order_columns[0]) if order_columns else F.lit(None)
    key_sets = [list(dimension.natural_key) for dimension in dimensions]
    key_stats = materialize(
        reports.groupingSets(
            key_sets, *[name for keys in key_sets for name in keys]
        ).agg(
            F.min(position.try_cast("bigint")).alias("first_seen"),
            F.count("*").alias("count"),
        )
    )
    return [
        key_stats.select(*keys, "first_seen", "count").dropna(subset=keys)
        for keys in key_sets
    ]


def unseen_keys(
    dimension: Dimension, members: DataFrame, sightings: DataFrame
) -> DataFrame:
    return sightings.join(members, list(dimension.natural_key), "left_anti")


def build_new_members(
    dimension: Dimension, members: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Build the rows to insert into ``members``, with surrogate keys after the current maximum.

    Keys are assigned in order of first appearance in the feed, falling back to natural key order,
    so they never depend on how the input was partitioned.
    """
    sort_keys = ["first_seen", *dimension.natural_key]
    new_keys = unseen_keys(dimension, members, sightings)
    if not (fits_in_one_task(members) or fits_in_one_task(sightings)):
        # A range sort would run the join twice. Materialising avoids that, and the result is
        # often small enough not to need a range sort.
        new_keys = materialize(new_keys)
    numbered_keys = number_rows(new_keys, sort_keys, "_number")
    surrogate_key = _max_surrogate_key(dimension, members) + F.col("_number")
    derived_columns = {dimension.key: surrogate_key, **dimension.attributes()}
    return numbered_keys.withColumns(derived_columns).select(*dimension.table.columns)


def with_is_new(dimension: Dimension, before: DataFrame, after: DataFrame) -> DataFrame:
    """Flag members of ``after`` added since ``before``. Relies on monotonically increasing keys."""
    return after.withColumn(
        "is_new", F.col(dimension.key) > _max_surrogate_key(dimension, before)
    )


def with_surrogate_key(
    reports: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    sightings: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each report, or null if no member matches."""
    key_lookup = members.select(*dimension.natural_key, dimension.key)
    return lookup_join(
        reports, key_lookup, dimension.natural_key, "left", key_counts=sightings
    )


def build_facts(
    reports: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    sighted_locations: DataFrame | None = None,
    sighted_dates: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per report, including duplicates.

    ``sighted_locations`` and ``sighted_dates`` are optional key counts used to detect hot keys.
    """
    measures = [
        name for name in FACT_CASES.columns if name not in (LOCATIONS.key, DATES.key)
    ]
    reports = reports.select(*LOCATIONS.natural_key, *DATES.natural_key, *measures)
    with_location_key = with_surrogate_key(
        reports, LOCATIONS, with_hash_join_hint(reports, locations), sighted_locations
    )
    return with_surrogate_key(with_location_key, DATES, dates, sighted_dates).select(
        *FACT_CASES.columns
    )


def _max_surrogate_key(dimension: Dimension, members: DataFrame) -> Column:
    return F.coalesce(members.agg(F.max(dimension.key)).scalar(), F.lit(0))
