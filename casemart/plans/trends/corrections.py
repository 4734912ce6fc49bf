"""Non-negative daily time series for charts and models that cannot handle negative corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.measures import sum_columns
from casemart.schemas import COUNT_COLUMNS
from casemart.sources.warehouse import Warehouse, open_star

# Adjustments below this fraction of the running total are floating-point error, not corrections.
ROUNDING_TOLERANCE = 1e-13


def absorb_corrections(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return daily counts per location, with negative corrections redistributed to other days.

    A negative count is set to 0 and deducted from the preceding days, latest first. Any remainder
    is deducted from the following days. Each measure's total is preserved unless it is negative.

    This amounts to capping the running total at its minimum over the current and all later days,
    so two windows are enough to apply every correction.
    """
    star = open_star(spark, warehouse)
    ascending_window = Window.partitionBy("location_id").orderBy("full_date")
    descending_window = Window.partitionBy("location_id").orderBy(F.desc("full_date"))

    def adjust_count(name: str) -> Column:
        daily, running_total, future_min = (
            F.col(f"{prefix}{name}") for prefix in ("", "running_", "lowest_")
        )
        adjustment = (running_total - future_min) + F.greatest(
            daily - running_total, F.lit(0.0)
        )
        adjusted = F.when(
            adjustment > ROUNDING_TOLERANCE * F.abs(running_total), daily - adjustment
        ).otherwise(daily)
        return F.greatest(adjusted, F.lit(0.0))

    return (
        star.with_dates(star.facts)
        .groupBy("location_id", "full_date")
        .agg(*sum_columns(*COUNT_COLUMNS))
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(ascending_window)
                for name in COUNT_COLUMNS
            }
        )
        .withColumns(
            {
                f"lowest_{name}": F.min(f"running_{name}").over(descending_window)
                for name in COUNT_COLUMNS
            }
        )
        .select(
            "location_id",
            "full_date",
            *[adjust_count(name).alias(name) for name in COUNT_COLUMNS],
            F.greatest(
                *[adjust_count(name) != F.col(name) for name in COUNT_COLUMNS]
            ).alias("is_adjusted"),
        )
    )
