"""Read and write CSV files with headers. Quotes are escaped by doubling and whitespace is kept."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from casemart.errors import SourceError
from casemart.functions.delimited import (
    QUOTE,
    split_fields,
    unquote,
    strip_byte_order_mark,
)
from casemart.functions.values import named
from casemart.operators.columns import with_column_once
from casemart.sources.tables import reading, replacing

CSV_OPTIONS = {"header": True, "escape": QUOTE, "unescapedQuoteHandling": "RAISE_ERROR"}
# Files with multiline fields cannot be split across tasks, so limit the size of output files.
ROWS_PER_FILE = 1_000_000
# Holds the raw text of a record whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_uneven_record"
# A record ends at a line break outside quotes, or at the end of the file.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?)++'


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with all columns as strings.

    Empty or missing fields are null. The job fails on a record with more fields than the header,
    an unclosed quote that spans other fields or records, or a file with a mismatched header.
    Use :mod:`casemart.sources.deliveries` to read folders with mixed headers.

    Each line is a record unless ``multi_line`` allows line breaks in quoted fields. Files that
    actually contain multiline fields are not splittable.
    """
    with reading(spark, path, "CSV"):
        lines_df = spark.read.text(path, lineSep="\n")
        is_multiline = multi_line and _has_multiline_fields(lines_df)
        reader = spark.read.options(
            **CSV_OPTIONS, sep=delimiter, multiLine=is_multiline
        )
        if is_multiline and any(line.value.endswith("\r") for line in lines_df.head(1)):
            # Set CRLF explicitly, as auto-detection would also normalize it inside quoted fields.
            reader = reader.option("lineSep", "\r\n")
        preview_df = reader.csv(path)
    if not preview_df.columns:
        raise SourceError(f"The CSV at {path} has no header.")
    # Skip header validation for a single file: it is unnecessary and would reject unnamed columns.
    reader = reader.option("enforceSchema", len(preview_df.inputFiles()) == 1)
    return read_records(reader, path, preview_df.columns, delimiter)


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files with a known header as strings, failing on malformed records."""
    reader = reader.options(
        **CSV_OPTIONS,
        sep=delimiter,
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    df = reader.schema(_text_schema([*header, _CORRUPT_RECORD_COLUMN])).csv(path)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    # Spark disallows querying only the corrupt record column, so reference a data column too.
    record_text = F.coalesce(corrupt_record, named(header[0]))
    is_valid = _validate_record(
        split_fields(corrupt_record, delimiter), record_text, len(header)
    )
    return df.where(F.when(corrupt_record.isNull(), True).otherwise(is_valid)).drop(
        _CORRUPT_RECORD_COLUMN
    )


def read_multiline_records(
    reader: DataStreamReader, path: str, header: Sequence[str]
) -> DataFrame:
    """Read a stream of CSV files like :func:`read_records`, allowing multiline fields.

    Spark's CSV reader accepts unclosed quotes, and a streaming query cannot count a file's quotes
    in advance. Each file is therefore read whole and must fit in a task's memory.
    """
    raw_records = F.regexp_extract_all(
        strip_byte_order_mark(F.col("value")), F.lit(_RECORD_PATTERN), 0
    )
    records_df = reader.text(path, wholetext=True).select(
        "_metadata", F.posexplode(raw_records).alias("number", "record")
    )
    fields = F.transform(split_fields(F.col("record")), unquote)
    is_data_row = (
        F.when(
            F.col("number") > 0,
            _validate_record(F.col("fields"), F.col("record"), len(header)),
        )
        .when(F.col("fields") == F.lit(list(header)), False)
        .otherwise(_raise_record_error("an unexpected header", F.col("record")))
    )
    columns = [
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(header)
    ]
    return (
        with_column_once(records_df, "fields", fields)
        .where(is_data_row)
        .select(*columns, "_metadata")
    )


def write_csv(df: DataFrame, folder: str, replaces: str | None = None) -> DataFrame:
    """Write CSV part files with headers and read them back with all columns as strings.

    The folder must be new, unless ``replaces`` specifies the kind of existing output to overwrite.
    """
    row_text = F.concat_ws(
        "", *[named(name) for name, dtype in df.dtypes if dtype == "string"]
    )
    observation = Observation()
    has_line_break = row_text.contains("\n") | row_text.contains("\r")
    df = df.observe(observation, F.bool_or(has_line_break).alias("breaks"))
    with (
        replacing(df, folder, replaces) if replaces else nullcontext(df.write)
    ) as writer:
        writer.options(
            **CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(folder)
    reader = df.sparkSession.read.options(
        **CSV_OPTIONS, multiLine=bool(observation.get["breaks"])
    )
    return reader.csv(folder, _text_schema(df.columns))


def _text_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _validate_record(fields: Column, record: Column, max_fields: int) -> Column:
    return (
        F.when(
            fields.isNull(),
            _raise_record_error(
                "a broken quote, or a field over several lines", record
            ),
        )
        .when(
            F.array_size(fields) > max_fields,
            _raise_record_error("a record with too many fields", record),
        )
        .otherwise(True)
    )


def _raise_record_error(reason: str, record: Column) -> Column:
    return F.raise_error(
        F.printf(F.lit(f"%s has {reason}: %.200s"), "_metadata.file_path", record)
    )


def _has_multiline_fields(lines_df: DataFrame) -> bool:
    """Return whether any quoted field spans lines. Raise ``SourceError`` on an unclosed quote."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit(QUOTE))
    )
    unbalanced_counts_df = (
        lines_df.where(quote_count % 2 == 1).groupBy("_metadata.file_path").count()
    )
    first_malformed_path = F.min(F.when(F.col("count") % 2 == 1, F.col("file_path")))
    malformed_file, multiline_file_count = unbalanced_counts_df.agg(
        first_malformed_path, F.count("*")
    ).first()
    if malformed_file:
        raise SourceError(
            f"{malformed_file} has a broken quote, which is never closed."
        )
    return multiline_file_count > 0
