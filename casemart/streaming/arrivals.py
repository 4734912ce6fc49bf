"""Streaming file sources. Files must appear atomically: write them elsewhere, then move them in.

Each micro-batch processes all available files. Files within a delivery are unordered, so limiting
the batch size could cause a job to process rows out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.schemas import Table
from casemart.sources.csv_files import read_records, read_multiline_records
from casemart.sources.feeds import FEED_HEADERS, read_feed


def read_parquet_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream Parquet files using the table's declared schema."""
    return spark.readStream.schema(table.ddl).parquet(folder)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    header: Sequence[str] = tuple(FEED_HEADERS.values()),
    multi_line: bool = False,
) -> DataFrame:
    """Stream raw CSV feed files. A file that does not conform to ``header`` fails the query.

    ``multi_line`` allows line breaks in quoted fields. If the header has no ``received_at`` column,
    it defaults to the file's modification time.
    """
    if multi_line:
        df = read_multiline_records(spark.readStream, folder, header)
    else:
        df = read_records(
            spark.readStream.option("enforceSchema", False), folder, header
        )
    if "received_at" not in header:
        df = df.withColumn("received_at", F.col("_metadata.file_modification_time"))
    return read_feed(spark, df.drop("_metadata"), "received_at")
