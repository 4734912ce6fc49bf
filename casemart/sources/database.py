"""JDBC access to warehouse tables in a relational database."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from casemart.errors import ConfigurationError, DatabaseError
from casemart.schemas import Table
from casemart.scratch import materialize
from casemart.session import is_single_process
from casemart.sources.store import Batch
from casemart.sources.tables import failing_as, create_empty_df

SETTINGS_PREFIX = "spark.casemart.jdbc."
ROWS_PER_STATEMENT = 10_000
FILL_ATTEMPTS = 3

LOADED_BATCHES = Table(
    "loaded_batches", {"batch_source": "string", "batch_sequence": "bigint"}
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """Connection settings and table operations for a JDBC database.

    ``options`` are Spark JDBC options, such as ``user``. ``table_names`` maps warehouse table names
    to database table names where they differ.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database that the session's ``spark.casemart.jdbc.*`` settings describe, if any.

        These are ``url``, ``connections``, ``table.NAME`` and any Spark JDBC option.
        """
        settings = _extract_prefixed_settings(SETTINGS_PREFIX, spark.conf.getAll)
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = settings.pop("connections", cls.connections)
        options = {
            key: value
            for key, value in settings.items()
            if not key.startswith("table.")
        }
        return cls(
            url,
            options,
            int(connections),
            _extract_prefixed_settings("table.", settings),
        )

    def name_of(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on its last bigint column.

        For facts this is the date key, which is much less skewed than the location key.
        """
        key = [name for name, dtype in table.types.items() if dtype == "bigint"][-1]
        with failing_as(
            DatabaseError, f"Cannot read {self.name_of(table)} from the database"
        ):
            column = self.quoted_columns(spark, table)[key]
            low, high = self._one_row(
                spark, table, f"MIN({column}) AS low, MAX({column}) AS high"
            )
            # Disable pushdown for tables with strings: the database may ignore case or padding.
            reader = self._reader(spark).options(
                dbtable=self.name_of(table),
                pushDownPredicate="string" not in table.types.values(),
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=key, lowerBound=low, upperBound=high + 1
                )
            return reader.load().selectExpr(*table.casts)

    def quoted_columns(self, spark: SparkSession, table: Table) -> dict[str, str]:
        """Map each column name to a quoted SQL identifier with the database's casing."""
        db_columns = self._reader(spark).load(dbtable=self.name_of(table)).columns
        db_names = {name.lower(): name for name in db_columns}
        return {name: f'"{db_names.get(name, name)}"' for name in table.columns}

    def create(self, spark: SparkSession, table: Table) -> None:
        """Create the table if it does not exist."""
        with failing_as(DatabaseError, "Cannot reach the database"):
            self._write(table, create_empty_df(spark, table), "ignore")

    def count(self, spark: SparkSession, table: Table) -> int:
        with failing_as(
            DatabaseError, f"Cannot read {self.name_of(table)} from the database"
        ):
            return self._one_row(spark, table, "COUNT(*) AS row_total")[0]

    def require_empty(self, spark: SparkSession, table: Table) -> None:
        """Create the table if needed, and raise ``DatabaseError`` if it is not empty."""
        self.create(spark, table)
        if self.count(spark, table):
            raise DatabaseError(f"{self.name_of(table)} already holds rows.")

    def fill(self, table: Table, df: DataFrame) -> None:
        """Load ``df`` into an empty or new table, inserting each row exactly once.

        Tasks commit independently, so losing an executor just after a commit causes duplicate
        inserts. If the row count does not match, the table is cleared and the load is retried.
        """
        spark, name = df.sparkSession, self.name_of(table)
        self.require_empty(spark, table)
        expected_count = df.count()
        for _ in range(FILL_ATTEMPTS):
            actual_count = None
            try:
                with failing_as(DatabaseError, f"Cannot write {name} to the database"):
                    self._write(table, df, "append")
                actual_count = self.count(spark, table)
            finally:
                if actual_count != expected_count:
                    self.undo_fill(spark, table)
            if actual_count == expected_count:
                return
            log.warning(
                "%s got %d rows instead of %d.", name, actual_count, expected_count
            )
        raise DatabaseError(
            f"{name} got a wrong number of rows {FILL_ATTEMPTS} times over."
        )

    def undo_fill(self, spark: SparkSession, table: Table) -> None:
        """Roll back a load by deleting all rows. The table must have been empty before the load."""
        self.execute(spark, [f"DELETE FROM {self.name_of(table)}"])

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run the statements as one transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        with (
            failing_as(DatabaseError, "The database refused the transaction"),
            closing(
                spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
            ) as conn,
        ):
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().execute(statement)
                conn.commit()
            except Py4JJavaError:
                conn.rollback()
                raise

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = (
            df.selectExpr(*table.casts).write.format("jdbc").options(**self._options())
        )
        writer.mode(mode).save(
            dbtable=self.name_of(table), batchsize=ROWS_PER_STATEMENT
        )

    def _one_row(self, spark: SparkSession, table: Table, aggregates: str) -> Row:
        query = f"SELECT {aggregates} FROM {self.name_of(table)}"
        return self._reader(spark).load(query=query).first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").option("fetchsize", ROWS_PER_STATEMENT)
        return reader.options(**self._options())

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "numPartitions": str(self.connections), **self.options}


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database for local runs, and drop it on exit."""
    if not is_single_process(spark):
        raise ConfigurationError(
            f"A cluster needs a shared database. Set {SETTINGS_PREFIX}url."
        )
    # Derby would otherwise leave a log file in the working directory.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


class DatabaseTransaction:
    """Buffers appends to multiple database tables and commits them atomically."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.database = database
        self._appends: list[tuple[Table, DataFrame]] = []
        self._fetched: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table, including pending appends. Stored rows are fetched only once."""
        if table not in self._fetched:
            self.database.create(self.spark, table)
            self._fetched[table] = materialize(self.database.read(self.spark, table))
        pending_dfs = [df for target, df in self._appends if target is table]
        return reduce(lambda acc, df: acc.union(df), pending_dfs, self._fetched[table])

    def batches(self) -> dict[str, int]:
        """Return the sequence number of the last applied batch for each source."""
        by_source = self.read(LOADED_BATCHES).groupBy("batch_source")
        return dict(by_source.max("batch_sequence").collect())

    def append(self, table: Table, df: DataFrame) -> None:
        self._appends.append((table, materialize(df.selectExpr(*table.casts))))

    def commit(self, batch: Batch | None = None) -> None:
        """Commit all pending appends in order and record ``batch`` as applied.

        Spark tasks cannot share a transaction, so they write to staging tables. A single database
        transaction then copies the rows into the target tables.
        """
        if batch is not None:
            self.append(
                LOADED_BATCHES, self.spark.createDataFrame([batch], LOADED_BATCHES.ddl)
            )
        spark = self.spark
        database = self.database
        inserts = []
        with ExitStack() as cleanup:
            for table, df in self._appends:
                staging_table = replace(table, name=f"work_{uuid.uuid4().hex}")
                database.create(spark, staging_table)
                cleanup.callback(
                    database.execute, spark, [f"DROP TABLE {staging_table.name}"]
                )
                database.fill(staging_table, df)

                database.create(spark, table)
                columns = ", ".join(database.quoted_columns(spark, table).values())
                target = f"{database.name_of(table)} ({columns})"
                inserts.append(
                    f"INSERT INTO {target} SELECT * FROM {staging_table.name}"
                )
            database.execute(spark, inserts)
        self._appends, self._fetched = [], {}


def _extract_prefixed_settings(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key[len(prefix) :]: value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
