"""Export denormalised rows partitioned by ``year=/month=``, for tools that cannot join tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.star import Star
from casemart.schemas import COUNT_TYPES, LOCATION_TYPES, Table
from casemart.scratch import new_folder
from casemart.sources.tables import replacing
from casemart.sources.warehouse import Warehouse, open_star

FLAT_CASES = Table(
    "flat_cases",
    {
        **LOCATION_TYPES,
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        **COUNT_TYPES,
        "suspected": "int",
    },
)


def export_all(star: Star, folder: str) -> None:
    """Write all monthly partitions, overwriting any previous export."""
    # Do not repartition by month first: that would send each month to a single task.
    with replacing(_select_export_rows(star), folder, "export") as writer:
        writer.partitionBy("year", "month").parquet(folder)


def export_month(star: Star, folder: str, year: int, month: int) -> None:
    """Overwrite one month's partition, even if it is now empty, leaving the others unchanged."""
    in_month = (F.col("year") == year) & (F.col("month") == month)
    rows = _select_export_rows(star.on_days(in_month)).drop("year", "month")
    with replacing(rows, folder, "export") as writer:
        writer.parquet(f"{folder}/year={year:d}/month={month:d}")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read all partitions of the export."""
    return spark.read.schema(FLAT_CASES.ddl).parquet(folder).select(*FLAT_CASES.columns)


def star_export(
    spark: SparkSession, warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    """Export the warehouse and return the exported rows.

    A full export is slow, so the latest month is then re-exported from the newest commit to
    pick up rows loaded for that month while the export was running.
    """
    folder = folder or new_folder(spark, "export")
    export_all(open_star(spark, warehouse), folder)

    star = open_star(spark, warehouse)
    latest_date = star.dates.orderBy(F.desc("full_date")).first()
    if latest_date is not None:
        export_month(star, folder, latest_date.year, latest_date.month)
    return read_export(spark, folder)


def _select_export_rows(star: Star) -> DataFrame:
    return star.flat_facts().select(*FLAT_CASES.columns)
