"""Limit the size of an operator's intermediate results and clean them up when it finishes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casemart.scratch import temporary_scope
from casemart.session import configured

SETTINGS = {
    # Each step is materialised to the shared folder, which makes its shuffle files redundant.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each writer buffers one row group in memory.
    "parquet.block.size": str(32 << 20),
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`temporary_scope` that deletes shuffle files as soon as each step finishes."""
    with configured(spark, SETTINGS), temporary_scope() as keep:
        yield keep
