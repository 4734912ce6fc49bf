"""Helpers for locating, reading and overwriting file-based tables.

A *dataset folder* contains multiple tables, each stored as ``NAME.parquet``.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from casemart import files
from casemart.errors import CasemartError, OutputError, SourceError
from casemart.schemas import Table

# A DataFrame, or the path to a dataset folder or to a single table's file or folder.
Source = DataFrame | str

# Left in the output folder when a job is killed mid-write.
_UNCOMMITTED_DIR = "_temporary"


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the table, selecting and casting columns to match its declared schema."""
    df = open_rows(spark, source, table)
    require_columns(df, table.columns, table.name)
    return df.selectExpr(*table.casts)


def open_rows(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read all columns of the table without enforcing its schema."""
    if isinstance(source, DataFrame):
        return source
    path = source if _is_single_table(spark, source) else table_path(source, table)
    with reading(spark, path, table.name):
        return spark.read.parquet(path)


def is_csv_source(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` is a path with no Parquet data, and is therefore read as CSV."""
    if isinstance(source, DataFrame):
        return False
    return not (
        _is_single_table(spark, source)
        or files.matches_any(spark, f"{source}/*.parquet")
    )


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits.

    This happens with highly compressed or non-splittable files.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() >= parallelism:
        return scan_df
    # Round-robin repartitioning would sort first for determinism, but scan order is already stable.
    return scan_df.repartition(parallelism, F.monotonically_increasing_id())


@contextmanager
def replacing(rows: DataFrame, folder: str, kind: str) -> Iterator[DataFrameWriter]:
    """Yield an overwrite-mode writer if ``folder`` is empty or has previous output of this kind.

    A marker file identifies previous output. Any other content, including other Spark output,
    raises ``OutputError``.
    """
    spark = rows.sparkSession
    marker = f"_casemart_{kind}"
    names = [
        name for name in files.list_names(spark, folder) if name != _UNCOMMITTED_DIR
    ]
    if names and marker not in names:
        raise OutputError(f"Not replacing {folder}: {names[-1]} is no earlier {kind}.")
    try:
        yield rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    finally:
        if not files.exists(spark, f"{folder}/{marker}"):
            files.write_bytes(spark, f"{folder}/{marker}", b"")


def table_path(dataset: str, table: Table) -> str:
    return f"{dataset}/{table.name}.parquet"


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in table.types.items()
    ]
    return spark.range(0).select(*columns).limit(0)


def require_columns(rows: DataFrame, columns: Iterable[str], what: str) -> None:
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise SourceError(f"{what} lacks the columns {', '.join(missing)}.")


@contextmanager
def reading(spark: SparkSession, path: str, what: str) -> Iterator[None]:
    """Raise a ``SourceError`` naming the expected data if ``path`` is missing or unreadable."""
    message = f"Cannot read {what} at {path}"
    if not files.matches_any(spark, path):
        raise SourceError(f"{message}: there is nothing there.")
    with failing_as(SourceError, message):
        yield


@contextmanager
def failing_as(error_type: type[CasemartError], message: str) -> Iterator[None]:
    """Re-raise Spark errors as ``error_type`` with a one-line message, chaining the original."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        first_line, _, _ = cause.strip().partition("\n")
        raise error_type(f"{message}: {first_line}") from error


def _is_single_table(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return files.matches_any(spark, f"{path}/{{part-*.parquet,*=*/*.parquet}}")
