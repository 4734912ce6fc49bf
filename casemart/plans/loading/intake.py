"""Jobs that inspect, validate and load :mod:`deliveries <casemart.sources.deliveries>`.

Each job accepts the deliveries as a table of lines or as a folder of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import parse_date
from casemart.functions.measures import sum_columns
from casemart.functions.values import is_integer, is_number, text_or_null
from casemart.operators.cleaning import get_valid_reports
from casemart.operators.joins import lookup_join
from casemart.operators.star import totals
from casemart.plans.loading.loader import load_reports
from casemart.schemas import LOCATION_COLUMNS, TOTAL_COLUMNS
from casemart.scratch import materialize, new_folder
from casemart.sources.deliveries import Deliveries, open_deliveries
from casemart.sources.feeds import FEED_HEADERS
from casemart.sources.store import Batch
from casemart.sources.tables import Source
from casemart.sources.warehouse import Target, apply_once

# From narrowest to widest: a column's inferred type is the widest that any of its values requires.
COLUMN_TYPES = ["empty", "integer", "double", "text"]


def csv_read_text(
    spark: SparkSession, source: Source, delimiter: str = ","
) -> DataFrame:
    """Return the raw text and header name of every field in every well-formed record."""
    return open_deliveries(spark, source, delimiter).fields()


def csv_read_typed(
    spark: SparkSession,
    source: Source,
    quarantine: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Return all records in the raw feed schema, also writing non-``ok`` records to ``quarantine``."""
    deliveries = open_deliveries(spark, source, delimiter)
    records_df = deliveries.typed_records()
    is_invalid = F.col("status") != "ok"
    records_df = materialize(
        records_df.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    )

    quarantine_cols = [
        *deliveries.file_columns,
        "line_no",
        "line_text",
        F.col("status").alias("reason"),
    ]
    quarantine_df = records_df.where(is_invalid).select(*quarantine_cols)
    quarantine_df.write.parquet(quarantine or new_folder(spark, "quarantine"))
    return records_df.drop("line_text")


def csv_infer_schema(
    spark: SparkSession, source: Source, delimiter: str = ","
) -> DataFrame:
    """Infer each file's column types from all of its values, to detect schema drift before loading."""
    deliveries = open_deliveries(spark, source, delimiter)
    value = text_or_null(F.col("field_text"))
    type_index = (
        F.when(value.isNull(), COLUMN_TYPES.index("empty"))
        .when(is_integer(value), COLUMN_TYPES.index("integer"))
        .when(is_number(value), COLUMN_TYPES.index("double"))
        .otherwise(COLUMN_TYPES.index("text"))
    )
    column_keys = ["file_id", "field_no"]
    fields_df = deliveries.fields()
    profile_df = fields_df.groupBy(*column_keys).agg(
        F.max(type_index).alias("widest"),
        F.count(value).alias("present_values"),
        F.count_if(value.isNull()).alias("missing_values"),
    )
    return (
        deliveries.columns()
        .join(profile_df, column_keys, "left")
        .fillna(0)
        .withColumn("inferred_type", F.lit(COLUMN_TYPES)[F.col("widest")])
        .select(
            *column_keys,
            "column_name",
            "inferred_type",
            "present_values",
            "missing_values"
        )
    )


def csv_load_or_reject(
    spark: SparkSession,
    source: Source,
    warehouse: Target | None = None,
    rejected: str | None = None,
    delimiter: str = ",",
    batch: Batch | None = None,
) -> DataFrame:
    """Load or reject each file as a whole, and return per-file load statistics.

    The list of rejected files, with the reason for each, is written to the ``rejected`` folder.
    """
    deliveries = open_deliveries(spark, source, delimiter)
    records_df = materialize(
        deliveries.typed_records().select("file_id", "status", *FEED_HEADERS)
    )
    status_df = materialize(validate_files(deliveries, records_df))
    is_valid = F.col("status") == "loaded"

    rejected_df = status_df.where(~is_valid).withColumnRenamed("status", "reason")
    rejected_df.write.parquet(rejected or new_folder(spark, "rejected-files"))

    reports_df = get_valid_reports(
        lookup_join(records_df, status_df.where(is_valid), ["file_id"], "left_semi")
    )
    apply_once(
        reports_df, warehouse or new_folder(spark, "warehouse"), batch, load_reports
    )

    load_stats_df = (
        totals(reports_df, "file_id", *LOCATION_COLUMNS)
        .groupBy("file_id")
        .agg(
            *sum_columns("fact_rows"),
            F.count("*").alias("locations"),
            *sum_columns(*TOTAL_COLUMNS)
        )
    )
    return status_df.join(load_stats_df, "file_id", "left").fillna(0)


def validate_files(deliveries: Deliveries, records_df: DataFrame) -> DataFrame:
    """Return each file's ``record_count`` and ``status``: the first failed check, or else ``loaded``.

    Unparseable counts are ignored in records without a valid date, since cleaning drops those anyway.
    """
    status = F.col("status")
    has_valid_date = parse_date(F.col("observation_date")).isNotNull()
    errors_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("record_count"),
        F.bool_or(status == "malformed").alias("malformed"),
        F.bool_or((status == "bad_count") & has_valid_date).alias("bad_count"),
    )
    missing_cols = F.array_except(F.lit(list(FEED_HEADERS.values())), "header")
    headers_df = deliveries.headers.select(
        "file_id", (F.array_size(missing_cols) == 0).alias("complete")
    )
    file_status = (
        F.when(~F.col("complete").eqNullSafe(True), "bad_header")
        .when(F.col("malformed"), "malformed")
        .when(F.col("bad_count"), "bad_count")
        .otherwise("loaded")
    )
    return (
        deliveries.lines.select(*deliveries.file_columns)
        .distinct()
        .join(headers_df, "file_id", "left")
        .join(errors_df, "file_id", "left")
        .select(*deliveries.file_columns, file_status.alias("status"), "record_count")
        .fillna(0)
    )
