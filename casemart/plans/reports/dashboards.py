"""Full dashboards. All panels share two fact aggregations, one by country and one by date."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.measures import recovery_rate, sum_columns
from casemart.operators.ranking import with_position_single_partition
from casemart.operators.star import Star
from casemart.plans.reports.charts import (
    build_deaths_pie,
    rank_countries,
    rank_by_fatality_rate,
)
from casemart.plans.reports.countries import country_list
from casemart.schemas import TOTAL_COLUMNS
from casemart.scratch import checkpoint, new_folder
from casemart.session import map_concurrently
from casemart.sources.tables import replacing
from casemart.sources.warehouse import Warehouse, open_star


def write_reports(
    star: Star, country_totals: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Overwrite each standard report in its own directory and read it back."""
    spark = country_totals.sparkSession
    reports = {
        "confirmed_by_date": _build_daily_curve(star),
        "top_confirmed": rank_countries(country_totals, "total_confirmed"),
        "deaths_share": build_deaths_pie(country_totals),
        "fatality_rate": rank_by_fatality_rate(country_totals),
        "top_recovered": rank_countries(country_totals, "total_recovered"),
    }

    def write_report(name: str) -> DataFrame:
        report, path = reports[name], f"{output}/{name}"
        with replacing(report, path, "report") as writer:
            writer.parquet(path)
        return spark.read.schema(report.schema).parquet(path)

    return dict(
        zip(reports, map_concurrently(spark, write_report, reports), strict=True)
    )


def batch_reports(
    spark: SparkSession, warehouse: Warehouse, output: str | None = None
) -> DataFrame:
    """Write the five standard reports under ``output`` and return the union of their rows."""
    star = open_star(spark, warehouse)
    totals = checkpoint(star.country_totals())
    reports = write_reports(star, totals, output or new_folder(spark, "reports"))
    return union_charts(reports, "report")


def dashboard_page(
    spark: SparkSession, warehouse: Warehouse, country: str | None = None
) -> DataFrame:
    """Return the rows of all web dashboard panels for ``country`` (default: the first country)."""
    star = open_star(spark, warehouse)
    # Facts with no matching location get a null country and only count toward global totals.
    all_totals = checkpoint(
        star.totals_by("location_id")
        .join(star.locations, "location_id", "left")
        .groupBy("country_region")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    country_totals = all_totals.dropna(subset="country_region")
    selected_totals = country_totals.where(
        F.col("country_region") == star.chosen_country(country)
    )
    summary = selected_totals.withColumn("recovery_rate", recovery_rate())
    panels = {
        "countries": country_list(spark, star).withColumn(
            "value", F.lit(None).cast("double")
        ),
        "world": _unpivot_indicators(
            all_totals.agg(*sum_columns(*TOTAL_COLUMNS)), TOTAL_COLUMNS
        ),
        "country": _unpivot_indicators(summary, [*TOTAL_COLUMNS, "recovery_rate"]),
        "confirmed_by_date": _build_daily_curve(star),
        "top_confirmed": rank_countries(country_totals, "total_confirmed"),
        "deaths_share": build_deaths_pie(country_totals, keep_empty=True).drop(
            "share_pct"
        ),
        "fatality_rate": rank_by_fatality_rate(country_totals),
    }
    return union_charts(panels, "panel")


def union_charts(charts: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union named charts. The first three columns of each must be its position, label and value."""

    def standardize_chart(name: str, chart: DataFrame) -> DataFrame:
        position, label, value, *extra_columns = chart.columns
        return chart.select(
            F.lit(name).alias(name_column),
            F.col(position).alias("position"),
            F.col(label).cast("string").alias("label"),
            F.col(value).alias("value"),
            *extra_columns,
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [standardize_chart(name, chart) for name, chart in charts.items()],
    )


def _build_daily_curve(star: Star) -> DataFrame:
    return with_position_single_partition(
        star.date_totals().select("full_date", "total_confirmed"), ["full_date"]
    )


def _unpivot_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` of a single-row DataFrame into (position, label, value) panel rows."""
    structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(column.removeprefix("total_")).alias("label"),
            F.col(column).alias("value"),
        )
        for position, column in enumerate(columns, start=1)
    ]
    return df.select(F.inline(F.array(*structs)))
