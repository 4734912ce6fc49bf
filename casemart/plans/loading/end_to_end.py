"""End-to-end pipeline: clean, load, reconcile and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.errors import CasemartError
from casemart.functions.measures import fatality_rate, recovery_rate
from casemart.operators.ranking import descending_order, number_rows
from casemart.plans.loading.loader import run_etl
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.plans.reports.charts import exceeds_case_threshold
from casemart.plans.reports.dashboards import write_reports
from casemart.schemas import COUNT_COLUMNS, TOTAL_COLUMNS
from casemart.scratch import checkpoint, new_folder, temporary_scope
from casemart.sources.tables import Source
from casemart.sources.warehouse import new_warehouse, open_star


def feed_to_reports(
    spark: SparkSession, feed: Source, output: str | None = None
) -> DataFrame:
    """Build ``staging``, a new ``warehouse`` and the ``reports`` under ``output`` from a raw feed.

    No report is published if the warehouse does not reconcile with staging. Returns the country
    rankings: each country's totals, its rank by each total, and its rates.
    """
    output = output or new_folder(spark, "run")
    warehouse = new_warehouse(spark, f"{output}/warehouse")
    # The staging data and the fact table are each read once and reused by all downstream steps.
    with temporary_scope():
        staged = run_etl(spark, feed, f"{output}/staging", warehouse)
        by_location, by_date = open_star(spark, warehouse).summed_by_each(
            "location_id", "date_id"
        )
        reconciliation = reconcile_totals(spark, by_date, staged.parsed_rows).first()
    if not reconciliation.is_match:
        raise CasemartError(
            f"Staging holds {reconciliation.source_total} confirmed cases, "
            f"but the warehouse holds {reconciliation.warehouse_total}."
        )

    country_totals_df = checkpoint(by_location.country_totals())
    write_reports(by_date, country_totals_df, f"{output}/reports")

    return _with_country_ranks(country_totals_df).select(
        "*",
        F.when(exceeds_case_threshold(), fatality_rate()).alias("fatality_rate"),
        recovery_rate().alias("recovery_rate"),
        F.lit(reconciliation.is_match).alias("is_match"),
    )


def _with_country_ranks(totals_df: DataFrame) -> DataFrame:
    """Rank countries by each of the three totals, unpivoting them so that one sort is enough."""
    unpivoted_df = totals_df.select(
        "*", F.posexplode(F.array(*TOTAL_COLUMNS)).alias("ranking", "total")
    )
    order_by = ["ranking", *descending_order("total", "country_region")]
    numbered_df = number_rows(unpivoted_df, order_by, "number")
    position = (F.col("number") - 1) % totals_df.agg(F.count("*")).scalar() + 1
    position_cols = [
        F.max(F.when(F.col("ranking") == index, F.col("position"))).alias(
            f"{measure}_position"
        )
        for index, measure in enumerate(COUNT_COLUMNS)
    ]
    ranked_df = numbered_df.withColumn("position", position.cast("int"))
    return ranked_df.groupBy("country_region", *TOTAL_COLUMNS).agg(*position_cols)
