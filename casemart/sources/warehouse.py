"""Open, update and clone warehouses.

A warehouse folder is either a :mod:`store <casemart.sources.store>`, as written by the loaders,
or a dataset folder with the three star schema tables as plain Parquet.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart import files
from casemart.errors import OutputError, SourceError
from casemart.operators.star import Star
from casemart.schemas import APPLIED_ROWS, FACT_CASES, STAR_TABLES, Table
from casemart.scratch import materialize, new_folder, temporary_scope
from casemart.session import map_concurrently
from casemart.sources.database import Database, DatabaseTransaction
from casemart.sources.store import Batch, Transaction, Segment, Snapshot
from casemart.sources.tables import read_table, table_path

# Reports read from a Warehouse; loads write to a Target.
Warehouse = Star | Database | str
Target = Database | str

AnyTransaction = Transaction | DatabaseTransaction
ApplyFn = Callable[[AnyTransaction, DataFrame], None]

log = logging.getLogger(__name__)


def open_star(spark: SparkSession, warehouse: Warehouse) -> Star:
    """Open the star schema from a folder (as of a single commit) or from a database.

    Accessing an unreadable table raises an error with its name and location.
    """
    if isinstance(warehouse, Star):
        return warehouse
    if isinstance(warehouse, Database):
        return Star(lambda table: _read_database_table(spark, warehouse, table))
    snapshot = Snapshot(spark, warehouse)
    if snapshot.version:
        return Star(snapshot.read)
    return Star(lambda table: read_table(spark, table_path(warehouse, table), table))


def new_warehouse(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` after checking that it has no warehouse, or a new folder if omitted."""
    if folder is None:
        return new_folder(spark, "warehouse")
    if any(map(begin_transaction(spark, folder).segments, STAR_TABLES)):
        raise OutputError(f"{folder} already holds a warehouse.")
    return folder


def begin_transaction(spark: SparkSession, target: Target) -> AnyTransaction:
    """Begin a transaction. A folder's first transaction registers its plain Parquet star tables."""
    if isinstance(target, Database):
        return DatabaseTransaction(spark, target)
    txn = Transaction(spark, files.qualify_path(spark, target))
    if not txn.version:
        for table in STAR_TABLES:
            if files.exists(spark, table_path(txn.root, table)):
                txn.borrow(table, Segment(table_path(txn.root, table)))
    return txn


def apply_once(
    df: DataFrame, target: Target, batch: Batch | None, apply_fn: ApplyFn
) -> bool:
    """Run ``apply_fn(txn, df)`` against a store or database and commit its writes atomically.

    Returns False without running it if ``batch`` has already been applied to the target.
    """
    txn = begin_transaction(df.sparkSession, target)
    if (
        batch is not None
        and txn.batches().get(batch.source, -math.inf) >= batch.sequence
    ):
        log.info("Skipping %s, which was applied before.", batch)
        return False
    with temporary_scope():
        apply_fn(txn, df)
        txn.commit(batch)
    return True


def copy_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tables: Sequence[Table] = STAR_TABLES,
) -> str:
    """Create a shallow clone and return its folder. Loading into it does not affect ``source``.

    Data files are immutable, so the clone references them in place and its cost is independent of
    data size. The files in ``source`` must be retained for as long as the clone references them.
    """
    # Opening the tables validates that they exist and have the required columns.
    map_concurrently(spark, open_star(spark, source).read, tables)
    source_txn = begin_transaction(spark, source)
    target_txn = Transaction(spark, new_warehouse(spark, target))
    for table in (*tables, APPLIED_ROWS):
        for segment in source_txn.segments(table):
            target_txn.borrow(table, segment._replace(path=source_txn.locate(segment)))
    target_txn.inherit(source_txn.batches())
    target_txn.commit()
    return target_txn.root


def compact_warehouse(spark: SparkSession, folder: str) -> list[str]:
    """Compact the small files produced by repeated loads, without changing any data.

    Returns the folders that the warehouse no longer references. They are not deleted, because
    running jobs and shallow clones may still need them.
    """
    txn = Transaction(spark, folder)
    if not txn.version:
        raise SourceError(f"Nothing was ever loaded into {folder}.")
    for table in STAR_TABLES:
        txn.compact(table)
    txn.commit()
    return [path for table in STAR_TABLES for path in txn.unused_folders(table)]


def _read_database_table(
    spark: SparkSession, database: Database, table: Table
) -> DataFrame:
    """Read a table, materializing dimensions because Spark cannot estimate JDBC table sizes."""
    df = database.read(spark, table)
    return df if table is FACT_CASES else materialize(df)
