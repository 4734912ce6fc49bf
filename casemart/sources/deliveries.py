"""Parse deliveries: CSV files from many offices, with varying headers and data quality.

Files are represented as a DataFrame of lines (``file_id``, ``line_no``, ``line_text``), so one
large file parallelizes as well as many small ones. Line 1 of a file, with any byte order mark
removed, is its *header*, and all other non-empty lines are *records*. A record is *malformed* if it
has invalid quoting, has more fields than its header, or is in a file with no parsable header.
"""

import posixpath
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart import files
from casemart.functions.delimited import split_fields, unquote, strip_byte_order_mark
from casemart.functions.values import parse_number, text_or_null
from casemart.operators.columns import with_column_once
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import number_rows
from casemart.schemas import COUNT_COLUMNS, FEED_LINES
from casemart.scratch import materialize, temporary_folder
from casemart.sources.feeds import FEED_HEADERS
from casemart.sources.tables import (
    Source,
    is_csv_source,
    open_rows,
    reading,
    require_columns,
)

# Spark skips files with these prefixes. They still count as deliveries unless they are metadata.
_HIDDEN_PREFIXES = ("_", ".")
_METADATA_SUFFIXES = ("_SUCCESS", ".crc")


class Deliveries:
    """Parses CSV headers and records from a DataFrame of lines."""

    def __init__(self, lines_df: DataFrame, delimiter: str = ","):
        require_columns(lines_df, FEED_LINES.columns, "The table of lines")
        self.lines = lines_df
        self.delimiter = delimiter
        self.file_columns = [
            name for name in ("file_id", "file_path") if name in lines_df.columns
        ]

    @cached_property
    def headers(self) -> DataFrame:
        """The ``file_id`` and ``header`` (an array of column names) of each file with a header."""
        text = strip_byte_order_mark(F.col("line_text"))
        names = F.transform(
            split_fields(F.when(text != "", text), self.delimiter), unquote
        )
        first_lines_df = self.lines.where(F.col("line_no") == 1)
        return materialize(
            first_lines_df.select("file_id", names.alias("header")).dropna()
        )

    def columns(self) -> DataFrame:
        """Return one row per file and header column."""
        names_df = self.headers.select(
            "file_id", F.posexplode("header").alias("index", "column_name")
        )
        return names_df.select(
            "file_id", (F.col("index") + 1).alias("field_no"), "column_name"
        )

    def fields(self) -> DataFrame:
        """Return one row per well-formed record and header column. Missing fields are ``''``."""
        records_df = lookup_join(self._records(), self.headers, ["file_id"])
        exploded_df = records_df.where(_is_well_formed(F.array_size("header"))).select(
            "file_id",
            "line_no",
            "fields",
            F.posexplode("header").alias("index", "column_name"),
        )
        return exploded_df.select(
            "file_id",
            "line_no",
            (F.col("index") + 1).alias("field_no"),
            "column_name",
            F.coalesce(unquote(F.get("fields", "index")), F.lit("")).alias(
                "field_text"
            ),
        )

    def typed_records(self) -> DataFrame:
        """Parse each record into a raw feed row, with its ``line_text`` and a ``status``.

        The status is ``malformed`` (all values are null; includes every record of a headerless
        file), ``bad_count`` (a non-numeric count is set to null) or ``ok``. Missing values are null.
        """
        # A missing column gets index -1, which yields null for every record.
        indexes = [
            F.array_position("header", header) - 1 for header in FEED_HEADERS.values()
        ]
        layouts_df = self.headers.select(
            "file_id",
            F.array_size("header").alias("width"),
            F.array(*indexes).cast("array<int>").alias("indexes"),
        )
        records_df = lookup_join(self._records(), layouts_df, ["file_id"], "left")
        is_well_formed = _is_well_formed(F.col("width"))
        extracted_df = records_df.withColumns(
            {
                name: F.when(
                    is_well_formed, unquote(F.get("fields", F.col("indexes")[position]))
                )
                for position, name in enumerate(FEED_HEADERS)
            }
        )
        text_df = extracted_df.withColumns(
            {name: text_or_null(F.col(name)) for name in FEED_HEADERS}
        )
        parsed_df = text_df.withColumns(
            {f"{name}_value": parse_number(F.col(name)) for name in COUNT_COLUMNS}
        )

        parse_failures = [
            F.isnotnull(name) & F.isnull(f"{name}_value") for name in COUNT_COLUMNS
        ]
        status = (
            F.when(~is_well_formed, "malformed")
            .when(F.greatest(*parse_failures), "bad_count")
            .otherwise("ok")
        )
        return parsed_df.select(
            *self.file_columns,
            "line_no",
            status.alias("status"),
            *[name for name in FEED_HEADERS if name not in COUNT_COLUMNS],
            *[F.col(f"{name}_value").alias(name) for name in COUNT_COLUMNS],
            "line_text",
        )

    def _records(self) -> DataFrame:
        records_df = self.lines.where(
            (F.col("line_no") != 1) & (F.col("line_text") != "")
        )
        return with_column_once(
            records_df, "fields", split_fields(F.col("line_text"), self.delimiter)
        )


def open_deliveries(
    spark: SparkSession, source: Source, delimiter: str = ","
) -> Deliveries:
    """Load deliveries from a table of lines or a folder of CSV files."""
    if is_csv_source(spark, source):
        return Deliveries(read_lines(spark, source), delimiter)
    return Deliveries(open_rows(spark, source, FEED_LINES), delimiter)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text files as numbered lines, each with its ``file_path``.

    File IDs are assigned in path order, and a zero-byte file yields a single empty line. Large
    files are read in parallel blocks, and cumulative line counts give each block's line offset.
    """
    with reading(spark, folder, "deliveries"):
        original_paths = _substitute_skipped_files(spark, folder)
        text_df = spark.read.text([folder, *original_paths])
    path = F.col("_metadata.file_path")
    if original_paths:
        names = map(posixpath.basename, original_paths)
        paths = original_paths.values()
        path_by_name = F.map_from_arrays(
            F.lit(list(names)), F.lit([quote(p, "/:") for p in paths])
        )
        path = F.coalesce(path_by_name[F.col("_metadata.file_name")], path)
    lines_df = materialize(
        text_df.select(
            path.alias("file_path"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.max("serial").alias("last"), F.count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = block_stats_df.select(
        *block_keys, (running_count - F.col("last")).alias("shift")
    )
    file_ids_df = number_rows(
        lines_df.select("file_path").distinct(), ["file_path"], "file_id"
    )
    return lookup_join(
        lines_df, materialize(offsets_df.join(file_ids_df, "file_path")), block_keys
    ).select(
        "file_id",
        "file_path",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _substitute_skipped_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Create readable temporary substitutes for the hidden and empty files that Spark skips.

    Returns a mapping from each temporary path to its original path.
    """
    original_paths = {}
    for path, size in files.get_file_sizes(spark, folder).items():
        name = posixpath.basename(path)
        if name.endswith(_METADATA_SUFFIXES) or (
            size and not name.startswith(_HIDDEN_PREFIXES)
        ):
            continue
        temp_dir = temporary_folder(spark)
        temp_path = f"{temp_dir}/{posixpath.basename(temp_dir)}"
        if size:
            temp_path += posixpath.splitext(name)[1]
            files.copy(spark, path, temp_path)
        else:
            files.write_bytes(spark, temp_path, b"\n")
        original_paths[temp_path] = path
    return original_paths


def _is_well_formed(header_width: Column) -> Column:
    return F.coalesce(F.array_size("fields") <= header_width, F.lit(False))
