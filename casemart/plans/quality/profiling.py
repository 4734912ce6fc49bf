"""Low-cost profiling of large datasets: mergeable sketches, heavy hitters and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import month_label
from casemart.operators.cleaning import get_valid_reports
from casemart.operators.heavy_hitters import find_heavy_hitters
from casemart.operators.sampling import stratified_sample
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS
from casemart.scratch import new_folder
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source
from casemart.sources.warehouse import Warehouse, open_star

# A Theta sketch of this size is exact up to 2^14 distinct values, with about 0.8% error above that.
SKETCH_SIZE_LOG2 = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.0005
AUDIT_ROWS_PER_COUNTRY = 50


def add_daily_sketches(spark: SparkSession, feed: Source, sketches: str) -> None:
    """Append a Theta sketch of the provinces with confirmed cases for each country and day.

    Sketches merge by set union, so new feeds can be appended and replays do not affect the counts.
    """
    with_cases = get_valid_reports(read_feed(spark, feed)).where(F.col("confirmed") > 0)
    province_sketch = F.theta_sketch_agg("province_state", SKETCH_SIZE_LOG2).alias(
        "provinces"
    )
    daily_sketches = with_cases.groupBy("country_region", "full_date").agg(
        province_sketch
    )
    daily_sketches.write.mode("append").parquet(sketches)


def count_reporting_locations(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting locations per country, for each month and for ``all`` time."""
    merged_sketch = F.theta_union_agg("provinces", SKETCH_SIZE_LOG2)
    return (
        daily_sketches.groupBy(
            "country_region", month_label(F.col("full_date")).alias("month")
        )
        .agg(merged_sketch.alias("provinces"))
        .withColumn("period_label", F.explode(F.array("month", F.lit("all"))))
        .groupBy("country_region", "period_label")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("locations"))
    )


def approx_reporting_locations(
    spark: SparkSession, feed: Source, sketches: str | None = None
) -> DataFrame:
    """Add a feed to the stored ``sketches`` and estimate reporting locations from them."""
    sketches = sketches or new_folder(spark, "sketches")
    add_daily_sketches(spark, feed, sketches)
    return count_reporting_locations(spark.read.parquet(sketches))


def approx_count_quantiles(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return approximate quantiles of per-report counts for each country and measure."""
    star = open_star(spark, warehouse)
    probabilities = list(QUANTILES.values())
    quantile_aggs = [
        F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
        for name in COUNT_COLUMNS
    ]
    quantile_columns = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        star.with_locations(star.facts)
        .groupBy("country_region")
        .agg(F.count("*").alias("fact_rows"), *quantile_aggs)
        .unpivot(
            ["country_region", "fact_rows"], list(COUNT_COLUMNS), "measure", "quantiles"
        )
        .select("country_region", "measure", "fact_rows", *quantile_columns)
    )


def approx_heavy_locations(
    spark: SparkSession, feed: Source, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter locations: those with at least ``min_share`` of the feed's valid rows."""
    heavy_hitters = find_heavy_hitters(
        get_valid_reports(read_feed(spark, feed)), LOCATION_COLUMNS, min_share
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_rows")


def audit_sample(
    spark: SparkSession, feed: Source, size: int = AUDIT_ROWS_PER_COUNTRY, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``size`` reports per country, with sampling weights.

    The sample is deterministic for a given seed, regardless of row order or partitioning.
    """
    columns = ["row_id", *LOCATION_COLUMNS, "full_date", "confirmed"]
    reports = get_valid_reports(read_feed(spark, feed, "row_id")).select(*columns)
    sample = stratified_sample(reports, ["country_region"], "row_id", size, seed)
    return sample.select(*columns, "weight")
