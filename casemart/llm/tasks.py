"""Helpers for running vectorized Arrow functions in Spark tasks with bounded memory."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import casemart
from casemart import files
from casemart.scratch import shared_folder

# Vectorized functions need tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20
# Spark's default lets each task hold several copies of a 64 MB batch, inside and outside the JVM.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

# Maps column names to lists or arrays of equal length.
Columns = Mapping[str, object]

_contexts_with_library: WeakSet = WeakSet()


def map_values(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF."""
    return _map_arrays(lambda array: [func(array)], column, return_type)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in slices of about ``slice_bytes``, keeping texts whole."""

    def apply_to_slices(array: pa.Array) -> Iterator[pa.Array]:
        return (func(array[row_slice]) for row_slice in text_slices(array, slice_bytes))

    return _map_arrays(apply_to_slices, texts, return_type)


def map_partitions(
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    df: DataFrame,
    schema_ddl: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the columns it yields to ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema).to_batches()
        _release_memory()

    return df.mapInArrow(run, schema_ddl)


def map_batches(
    func: Callable[[pa.RecordBatch], Iterable[Columns]], df: DataFrame, schema_ddl: str
) -> DataFrame:
    """Apply a stateless function to each record batch using :func:`map_partitions`."""
    return map_partitions(
        lambda batches: (columns for batch in batches for columns in func(batch)),
        df,
        schema_ddl,
    )


def map_groups(
    func: Callable[[pa.RecordBatch], Columns],
    df: DataFrame,
    keys: list[str],
    schema_ddl: str,
) -> DataFrame:
    """Run ``func`` with ``applyInArrow``, one batch per group. The caller must bound group size."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def run(group: pa.Table) -> pa.Table:
        return pa.table(func(pa.concat_batches(group.to_batches())), schema)

    return df.groupBy(*keys).applyInArrow(run, schema_ddl)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of similar size, each at most ``slice_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    total_bytes = max(int(sizes.sum()), 1)
    slice_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // slice_bytes) // total_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit, unless already set, and ship this library to the executors.

    The limit is not restored afterwards, because results are evaluated lazily.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _release_memory() -> None:
    """Release unused memory to the OS, since Spark keeps idle Python workers alive."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library with ``addPyFile`` so executors can import it without installing it."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(casemart.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit distributes.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        temp_folder = files.TemporaryFolder(
            spark, f"{shared_folder(spark)}/casemart/temporary"
        )
        path = f"{temp_folder.path}/casemart-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(sc)


def _map_arrays(
    func: Callable[[pa.Array], Iterable[pa.Array]], column: Column, return_type: str
) -> Column:
    _configure_session(SparkSession.active())

    @F.arrow_udf(return_type)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from func(array)
        _release_memory()

    return run(column)
