"""Weekly case curve models: phase segmentation and clustering by curve shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import week_start
from casemart.functions.segmentation import optimal_segment_boundaries
from casemart.operators.columns import with_column_once
from casemart.scratch import materialize, new_folder
from casemart.sources.warehouse import Warehouse, open_star

MAX_CLUSTERING_STEPS = 100


def epidemic_phases(
    spark: SparkSession, warehouse: Warehouse, phases: int = 4
) -> DataFrame:
    """Split each location's weekly cases into ``phases`` segments that minimise squared error.

    Missing weeks within a location's date range count as 0. ``total_error`` is the location's sum
    of squared differences between each week's cases and the mean of its phase.
    """

    def week_start_at(offset: Column) -> Column:
        return F.date_add("origin", offset * 7)

    def build_phase(stop: Column, index: Column) -> Column:
        start = F.col("boundaries")[index]
        weekly_cases = F.slice("series", start + 1, stop - start)
        return F.struct(
            (index + 1).alias("phase_no"),
            week_start_at(start).alias("first_week"),
            week_start_at(stop - 1).alias("last_week"),
            (_array_sum(weekly_cases) / (stop - start)).alias("mean_weekly"),
            weekly_cases.alias("weeks"),
        )

    def sum_squared_errors(phase: Column) -> Column:
        return _array_sum(
            F.transform(phase["weeks"], lambda x: (x - phase["mean_weekly"]) ** 2)
        )

    offsets = F.sequence(F.lit(0), (F.datediff("latest", "origin") / 7).cast("int"))
    return (
        open_star(spark, warehouse)
        .weekly_confirmed()
        .transform(_build_weekly_curves)
        .withColumn(
            "series", F.transform(offsets, lambda i: _cases_in_week(week_start_at(i)))
        )
        .withColumn("boundaries", optimal_segment_boundaries(F.col("series"), phases))
        .withColumn("runs", F.transform(F.slice("boundaries", 2, phases), build_phase))
        .withColumn("total_error", _array_sum(F.transform("runs", sum_squared_errors)))
        .select("location_id", F.inline("runs"), "total_error")
        .drop("weeks")
    )


def curve_clusters(
    spark: SparkSession,
    warehouse: Warehouse,
    mean_shapes: str | None = None,
    clusters: int = 8,
    min_cases: float = 1000,
    seed: int = 0,
) -> DataFrame:
    """Cluster locations with k-means on their weekly case curves, normalised by total cases.

    Missing and negative weekly counts are treated as 0, and locations with fewer than
    ``min_cases`` are excluded. Each cluster's mean share of cases per week is written to the
    ``mean_shapes`` directory.
    """
    star = open_star(spark, warehouse)
    all_weeks = star.dates.agg(
        F.sort_array(F.collect_set(week_start("full_date")))
    ).scalar()
    total = F.col("total_confirmed")
    shapes_df = materialize(
        star.weekly_confirmed()
        .where(F.col("confirmed") > 0)
        .transform(_build_weekly_curves)
        .where(total >= min_cases)
        .withColumn("weeks", all_weeks)
        .withColumn(
            "shape", F.transform("weeks", lambda week: _cases_in_week(week) / total)
        )
        .drop("by_week")
    )

    if shapes_df.isEmpty():
        clustered_df = shapes_df.withColumn("prediction", F.lit(0))
    else:
        features_df = shapes_df.withColumn("features", array_to_vector(F.col("shape")))
        model = KMeans(k=clusters, maxIter=MAX_CLUSTERING_STEPS, seed=seed).fit(
            features_df
        )
        clustered_df = model.transform(features_df)
    clustered_df = clustered_df.withColumn("cluster_no", F.col("prediction") + 1)

    mean_shapes_df = (
        clustered_df.select("cluster_no", F.inline(F.arrays_zip("weeks", "shape")))
        .groupBy("cluster_no", F.col("weeks").alias("week_start"))
        .agg(F.avg("shape").alias("mean_share"))
    )
    mean_shapes_df.write.parquet(mean_shapes or new_folder(spark, "mean-shapes"))
    return clustered_df.select("location_id", "total_confirmed", "cluster_no")


def _build_weekly_curves(weeks: DataFrame) -> DataFrame:
    """Aggregate to one row per location with its date range, total and ``by_week`` case map."""
    curves_df = weeks.groupBy("location_id").agg(
        F.min("week_start").alias("origin"),
        F.max("week_start").alias("latest"),
        F.sum("confirmed").alias("total_confirmed"),
        F.collect_list(F.struct("week_start", "confirmed")).alias("entries"),
    )
    return with_column_once(curves_df, "by_week", F.map_from_entries("entries")).drop(
        "entries"
    )


def _cases_in_week(week: Column) -> Column:
    return F.zeroifnull(F.col("by_week")[week])


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
