"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from casemart import files
from casemart.session import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PART = "part"
_DISK_CACHE_CONF = {
    # Disk blocks are already compressed, so columnar compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The serializer retains its last 100 batches, so small batches keep task memory usage low.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, by default under Spark's warehouse."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for use when no output path is specified."""
    return f"{shared_folder(spark)}/casemart/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Faster than :func:`materialize` for aggregates."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics, which determine whether a later join can broadcast it.
    """
    folder = temporary_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by all actions in a ``with`` block.

    The first action caches the data in columnar format on executor-local disk only. Partitions
    lost with an executor are recomputed, so ``rows`` must be deterministic. The data is unpersisted
    when the enclosing :func:`temporary_scope` exits, or when this block exits if there is none.
    """
    with configured(rows.sparkSession, _DISK_CACHE_CONF):
        rows.persist(StorageLevel.DISK_ONLY)
    with ExitStack() as local_cleanup:
        (_cleanup_stack.get() or local_cleanup).callback(rows.unpersist)
        yield rows


def split(rows: DataFrame, label: Column) -> dict[str, DataFrame]:
    """Partition ``rows`` into one temporary table per label in a single pass, sorted by label."""
    spark = rows.sparkSession
    folder = temporary_folder(spark)
    return {
        value: spark.read.schema(rows.schema).parquet(f"{folder}/{subfolder}")
        for value, subfolder in write_by_label(rows, label, folder).items()
    }


def write_by_label(rows: DataFrame, label: Column, folder: str) -> dict[str, str]:
    """Write Parquet partitioned by ``label`` and return a mapping of label to subfolder."""
    rows.withColumn(_PART, label).write.mode("append").partitionBy(_PART).parquet(
        folder
    )
    prefix = f"{_PART}="
    entries = files.list_names(rows.sparkSession, folder)
    return {
        entry.removeprefix(prefix): entry
        for entry in entries
        if entry.startswith(prefix)
    }


@contextmanager
def temporary_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the temporary tables created in a ``with`` block when it exits.

    They would otherwise remain until the application ends, which can be months for a streaming job.
    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield materialize_in_outer_scope


def temporary_folder(spark: SparkSession) -> str:
    """Return a new folder that is deleted on scope exit, or on application exit if unscoped."""
    folder = files.TemporaryFolder(spark, f"{shared_folder(spark)}/casemart/temporary")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path
