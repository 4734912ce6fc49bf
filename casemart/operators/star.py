"""The star schema, with the joins and aggregations shared by the reports.

The location dimension grows with the fact table, and facts may be heavily skewed to one location.
Facts are therefore pre-aggregated by key before the join where possible, and otherwise joined with
:func:`~casemart.operators.joins.lookup_join`.

All totals are plain sums over all dates, so facts must be new cases rather than running totals.
A fact is included only if it has a matching row in every dimension that the result needs.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import week_start
from casemart.functions.measures import sum_counts, sum_columns
from casemart.operators.joins import lookup_join, prefilter_by_keys
from casemart.schemas import (
    COUNT_COLUMNS,
    DIM_DATE,
    DIM_LOCATION,
    FACT_CASES,
    TOTAL_COLUMNS,
    Table,
)
from casemart.scratch import checkpoint


class Star:
    """The three warehouse tables, each loaded lazily with ``read`` on first use."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    @classmethod
    def of(
        cls, locations_df: DataFrame, dates_df: DataFrame, facts_df: DataFrame
    ) -> "Star":
        """Create a star from existing DataFrames, such as catalog tables."""
        return cls(
            {DIM_LOCATION: locations_df, DIM_DATE: dates_df, FACT_CASES: facts_df}.get
        )

    @property
    def locations(self) -> DataFrame:
        return self.read(DIM_LOCATION)

    @property
    def dates(self) -> DataFrame:
        return self.read(DIM_DATE)

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_CASES)

    def last_day(self) -> Column:
        """Return the latest date in the date dimension as a scalar subquery."""
        return self.dates.agg(F.max("full_date")).scalar()

    def on_days(self, condition: Column) -> "Star":
        """Filter the star to the dates matching ``condition``, which should select only a few.

        The date keys are collected so that they can be pushed down to the fact table scan as
        literals, which lets it skip the files for all other dates.
        """
        date_rows = self.dates.where(condition).select("date_id").collect()
        date_filter = F.col("date_id").isin([row.date_id for row in date_rows])

        def read(table: Table) -> DataFrame:
            return (
                self.read(table).where(date_filter)
                if "date_id" in table.types
                else self.read(table)
            )

        return Star(read)

    def in_country(self, country: str | None) -> "Star":
        """Filter the star to one country's locations, defaulting to the first country by name.

        If the location keys can be broadcast, other countries' facts are dropped before any shuffle.
        """
        locations_df = self.locations.where(
            F.col("country_region") == self.chosen_country(country)
        )

        def read(table: Table) -> DataFrame:
            if table is FACT_CASES:
                return prefilter_by_keys(self.facts, locations_df.select("location_id"))
            return locations_df if table is DIM_LOCATION else self.read(table)

        return Star(read)

    def summed_by_each(self, *keys: str) -> list["Star"]:
        """Return one star per key, with facts pre-aggregated to that key and its counts in one pass.

        Per-key and overall totals match those of this star, but ``fact_rows`` is not preserved.
        """
        exploded_df = self.facts.select(
            F.posexplode(F.array(*keys)).alias("index", "key"), *COUNT_COLUMNS
        )
        sums_df = checkpoint(
            exploded_df.groupBy("index", "key").agg(*sum_columns(*COUNT_COLUMNS))
        )

        def build_star(index: int, key: str) -> Star:
            facts_df = sums_df.where(F.col("index") == index).select(
                F.col("key").alias(key), *COUNT_COLUMNS
            )
            return Star.of(self.locations, self.dates, facts_df)

        return [build_star(index, key) for index, key in enumerate(keys)]

    def chosen_country(self, country: str | None) -> Column:
        """Return ``country`` as a literal, or the first country by name if it is ``None``."""
        if country is None:
            return self.locations.agg(F.min("country_region")).scalar()
        return F.lit(country)

    def countries(self) -> DataFrame:
        """Return the distinct countries in the location dimension, including those without facts."""
        return self.locations.select("country_region").distinct()

    def with_dates(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.dates, ["date_id"])

    def with_locations(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.locations, ["location_id"])

    def flat_facts(self) -> DataFrame:
        """Return the facts denormalized with the attributes of both dimensions."""
        return self.with_dates(self.with_locations(self.facts))

    def totals_by(self, *keys: str) -> DataFrame:
        """Return ``fact_rows`` and the three totals, grouped by the given fact columns."""
        return totals(self.facts, *keys)

    def location_totals(self) -> DataFrame:
        """Return the totals and names of each location that has facts."""
        return self.totals_by("location_id").join(self.locations, "location_id")

    def country_totals(self) -> DataFrame:
        return (
            self.location_totals()
            .groupBy("country_region")
            .agg(*sum_columns(*TOTAL_COLUMNS))
        )

    def date_totals(self) -> DataFrame:
        return (
            self.totals_by("date_id")
            .join(self.dates, "date_id")
            .select("full_date", *TOTAL_COLUMNS)
        )

    def country_day_totals(self) -> DataFrame:
        return totals(self.flat_facts(), "country_region", "full_date")

    def location_spans(self) -> DataFrame:
        """Return each location's first and last fact dates, and the totals of its dated facts."""
        return (
            self.with_dates(self.facts)
            .groupBy("location_id")
            .agg(
                F.min("full_date").alias("first_date"),
                F.max("full_date").alias("last_date"),
                F.count("*").alias("fact_rows"),
                *sum_counts(),
            )
        )

    def daily_confirmed(self) -> DataFrame:
        """Sum ``confirmed`` by ``location_id`` and ``full_date``.

        The result has one row per location and day regardless of the number of facts, so the size
        of a per-location window or array is bounded by the number of dates.
        """
        by_day = self.with_dates(self.facts).groupBy("location_id", "full_date")
        return by_day.agg(*sum_columns("confirmed"))

    def weekly_confirmed(self) -> DataFrame:
        """Sum ``confirmed`` by ``location_id`` and ``week_start`` (Monday), for weeks with facts."""
        week = week_start("full_date").alias("week_start")
        return (
            self.with_dates(self.facts)
            .groupBy("location_id", week)
            .agg(*sum_columns("confirmed"))
        )


def totals(df: DataFrame, *keys: str, counted_as: str = "fact_rows") -> DataFrame:
    """Return the row count and the sums of the three count columns for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(counted_as), *sum_counts())
