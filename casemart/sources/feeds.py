"""I/O for raw and staged feeds, stored as tables or as CSV files with headers."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import parse_date_or_fail
from casemart.functions.values import nan_to_null, fail_if_null, parse_number
from casemart.schemas import CASE_FEED, COUNT_COLUMNS, STAGED_FEED, Table
from casemart.sources.csv_files import read_csv, write_csv
from casemart.sources.tables import Source, is_csv_source, open_rows, require_columns

# Maps raw feed column names to CSV headers.
FEED_HEADERS = {
    "observation_date": "ObservationDate",
    "province_state": "Province/State",
    "country_region": "Country/Region",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
}

# Maps staging column names to CSV headers.
STAGING_HEADERS = {
    "last_update": "Last Update",
    "province_state": "Province/State",
    "country": "Country",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
    "suspected": "Suspected",
}

# Column names reserved by the cleaning step.
_RESERVED_COLUMNS = ("full_date", "last_update", "last update", "country")


class Staging(NamedTuple):
    """A staged feed read back from its files, with row counts."""

    rows: DataFrame
    valid_rows: int
    # Number of raw rows dropped during cleaning, by reason.
    dropped_rows: Mapping[str, int] = {}
    # Set after a load: ``rows`` projected to the columns that the load read.
    parsed_rows: DataFrame | None = None


def read_feed(spark: SparkSession, feed: Source, *required_columns: str) -> DataFrame:
    """Read the raw feed, resolving its six columns by schema name or CSV header.

    ``required_columns`` lists the otherwise optional columns that the job needs: ``row_id`` (also
    ``RowId`` in CSV) or ``received_at``. Other extra columns pass through unchanged, except that
    names reserved by the cleaning step are prefixed with ``raw_``.

    CSV feeds must have one record per line. For multiline CSV, pass in the DataFrame returned by
    :func:`read_csv`.
    """
    df = _open_source(spark, feed, CASE_FEED, multi_line=False)
    renames = _invert_headers(FEED_HEADERS)
    renames |= {
        name: f"raw_{name}" for name in df.columns if name.lower() in _RESERVED_COLUMNS
    }
    if "row_id" in required_columns and "row_id" not in df.columns:
        renames["RowId"] = "row_id"
    df = _rename_columns(df, renames)
    require_columns(df, [*FEED_HEADERS, *required_columns], "The feed")
    return df.withColumns(
        {name: F.col(name).cast(CASE_FEED.types[name]) for name in required_columns}
    )


def write_feed(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write raw rows as a CSV feed and read it back with all columns as strings."""
    return read_feed(
        raw_df.sparkSession, write_csv(_rename_columns(raw_df, FEED_HEADERS), folder)
    )


def write_staging(staged_df: DataFrame, folder: str) -> Staging:
    """Overwrite the staging CSV, counting rows during the write."""
    observation = Observation()
    observed_df = staged_df.observe(observation, F.count("*").alias("rows"))
    csv_df = write_csv(
        _rename_columns(observed_df, STAGING_HEADERS), folder, replaces="staging"
    )
    return Staging(
        read_staging(staged_df.sparkSession, csv_df), observation.get["rows"]
    )


def read_staging(spark: SparkSession, staging: Source) -> DataFrame:
    """Read staged rows, casting dates and counts. Extra columns pass through unchanged.

    Staged data is expected to be clean, so an unparsable date or count fails the job that uses it.
    """
    df = _rename_columns(
        _open_source(spark, staging, STAGED_FEED, multi_line=True),
        _invert_headers(STAGING_HEADERS),
    )
    require_columns(df, STAGING_HEADERS, "Staging")
    source_types = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        value = F.col(name)
        target_type = STAGED_FEED.types[name]
        if source_types[name] != "string":
            normalized = value if target_type == "date" else nan_to_null(value)
            return fail_if_null(normalized, value.cast("string"), name).cast(
                target_type
            )
        if target_type == "date":
            return parse_date_or_fail(value)
        return fail_if_null(parse_number(value), value, name).cast(target_type)

    return df.withColumns(
        {
            name: cast_column(name)
            for name in ("last_update", *COUNT_COLUMNS, "suspected")
        }
    )


def _open_source(
    spark: SparkSession, source: Source, table: Table, multi_line: bool
) -> DataFrame:
    if is_csv_source(spark, source):
        return read_csv(spark, source, multi_line=multi_line)
    return open_rows(spark, source, table)


def _rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def _invert_headers(headers: dict[str, str]) -> dict[str, str]:
    return {header: name for name, header in headers.items()}
