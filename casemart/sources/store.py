"""A Parquet table store with atomic multi-table commits.

Spark commits one table at a time, but a load must update three tables atomically. Each write
therefore goes to a new folder, and a small versioned commit file then lists the folders that make
up each table, along with the applied batches::

    ROOT/_commits/0000000007.json
    ROOT/fact_cases/<write id>/part-*.parquet

Readers use the latest commit file, so they never see uncommitted writes from a failed job. Files
are never modified or deleted, which gives readers snapshot isolation from concurrent commits.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart import files
from casemart.errors import CommitConflictError
from casemart.operators.merging import MergeStrategy
from casemart.schemas import Table
from casemart.scratch import write_by_label
from casemart.sources.tables import create_empty_df


class Batch(NamedTuple):
    """An idempotency key for a batch. Sequence numbers increase monotonically per source."""

    source: str
    sequence: int = 0


class Segment(NamedTuple):
    """A folder of data files belonging to a table.

    If ``partition`` is None, it may contain rows from any partition. Partitions listed in
    ``superseded`` have been rewritten elsewhere and are filtered out on read.
    """

    path: str
    partition: str | None = None
    borrowed: bool = False
    superseded: tuple[str, ...] = ()

    def without(self, partitions: Collection[str]) -> "Segment":
        return self._replace(superseded=tuple(sorted({*self.superseded, *partitions})))


class Snapshot:
    """A view of the tables as of the latest commit. Tables are empty before the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        names = files.list_names(spark, f"{self.root}/_commits")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)

        state = {"tables": {}, "batches": {}}
        if self.version:
            state = json.loads(files.read_text(spark, self._commit_path(self.version)))
        self._batches: dict[str, int] = state["batches"]
        self._segments = {
            name: [Segment(**segment).without(()) for segment in segments]
            for name, segments in state["tables"].items()
        }

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, self.segments(table))

    def batches(self) -> dict[str, int]:
        """Return the sequence number of the last applied batch for each source."""
        return dict(self._batches)

    def segments(self, table: Table) -> list[Segment]:
        return self._segments.get(table.name, [])

    def locate(self, segment: Segment) -> str:
        return segment.path if segment.borrowed else f"{self.root}/{segment.path}"

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders not referenced by this snapshot (superseded or uncommitted)."""
        used = {
            seg.path.split("/")[1] for seg in self.segments(table) if not seg.borrowed
        }
        folder = f"{self.root}/{table.name}"
        unused = set(files.list_names(self.spark, folder)) - used
        return [f"{folder}/{name}" for name in sorted(unused)]

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        paths = defaultdict(list)
        for segment in segments:
            paths[segment.superseded].append(self.locate(segment))

        def read_segments(superseded: tuple[str, ...]) -> DataFrame:
            df = self.spark.read.schema(table.ddl).parquet(*paths[superseded])
            return df.where(~_is_in_partitions(table, superseded)) if superseded else df

        dfs = list(map(read_segments, paths)) or [create_empty_df(self.spark, table)]
        return reduce(DataFrame.unionByName, dfs)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


class Transaction(Snapshot):
    """Stages writes on top of a snapshot. Other readers cannot see them until :meth:`commit`."""

    def append(self, table: Table, rows: DataFrame) -> None:
        self._segments[table.name] = [*self.segments(table), self._write(table, rows)]

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        self._segments[table.name] = [self._write(table, rows)]

    def borrow(self, table: Table, segment: Segment) -> None:
        """Register Parquet data at an absolute path as part of the table, without copying it."""
        self._segments[table.name] = [
            *self.segments(table),
            segment._replace(borrowed=True),
        ]

    def inherit(self, batches: Mapping[str, int]) -> None:
        """Mark another store's batches as applied when this store is derived from its data."""
        self._batches.update(batches)

    def merge(
        self, table: Table, incoming_df: DataFrame, merge_fn: MergeStrategy
    ) -> None:
        """Replace the existing rows with ``merge_fn(existing_df, incoming_df)``.

        For a partitioned table, only the partitions present in ``incoming_df`` are rewritten. This
        evaluates ``incoming_df`` twice, so callers should materialize it if it is expensive.
        """
        if table.partition is None:
            self.overwrite(table, merge_fn(self.read(table), incoming_df))
        else:
            self.rewrite(
                table,
                get_partition_values(table, incoming_df),
                lambda df: merge_fn(df, incoming_df),
            )

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the given partitions by applying ``transform`` to their rows."""
        if not partitions:
            return
        segments = self.segments(table)
        replaced = [segment for segment in segments if segment.partition in partitions]
        unpartitioned = [segment for segment in segments if segment.partition is None]
        existing_df = self._scan(table, replaced + unpartitioned).where(
            _is_in_partitions(table, partitions)
        )
        new_segments = self._write_partitions(table, transform(existing_df))
        self._segments[table.name] = new_segments + [
            segment.without(partitions) if segment.partition is None else segment
            for segment in segments
            if segment not in replaced
        ]

    def compact(self, table: Table, max_segments: int = 1) -> None:
        """Compact appended segments into evenly sized files if they exceed ``max_segments``."""
        candidates = [
            seg for seg in self.segments(table) if not (seg.partition or seg.borrowed)
        ]
        if len(candidates) > max_segments:
            df = self._scan(table, candidates).withColumn(
                "_group", F.expr(table.partition or "0")
            )
            compacted = self._write_partitions(table, df.hint("rebalance", "_group"))
            unchanged = [
                segment for segment in self.segments(table) if segment not in candidates
            ]
            self._segments[table.name] = unchanged + compacted

    def commit(self, batch: Batch | None = None) -> None:
        """Atomically commit all writes and record ``batch`` as applied."""
        if batch is not None:
            self._batches[batch.source] = batch.sequence
        tables = {
            name: [s._asdict() for s in segments]
            for name, segments in self._segments.items()
        }
        state = json.dumps({"tables": tables, "batches": self._batches}, indent=1)
        if not files.write_text_atomically(
            self.spark, self._commit_path(self.version + 1), state
        ):
            raise CommitConflictError(f"Another job committed to {self.root} first.")
        self.version += 1

    def _write_partitions(self, table: Table, rows: DataFrame) -> list[Segment]:
        if table.partition is None:
            return [self._write(table, rows)]
        folder = _new_data_folder(table)
        typed_df = rows.selectExpr(*table.casts)
        partition_dirs = write_by_label(
            typed_df, _partition_expr(table), f"{self.root}/{folder}"
        )
        return [
            Segment(f"{folder}/{subdir}", value)
            for value, subdir in partition_dirs.items()
        ]

    def _write(self, table: Table, rows: DataFrame) -> Segment:
        segment = Segment(_new_data_folder(table))
        rows.selectExpr(*table.casts).write.parquet(self.locate(segment))
        return segment


def get_partition_values(table: Table, rows: DataFrame) -> set[str]:
    """Return the distinct values of the table's partition expression in ``rows``."""
    return {row[0] for row in rows.select(_partition_expr(table)).distinct().collect()}


def _is_in_partitions(table: Table, partitions: Collection[str]) -> Column:
    if table.partition_range:
        return F.expr(
            " OR ".join(map(table.partition_range.format, sorted(partitions)))
        )
    return _partition_expr(table).isin(*partitions)


def _partition_expr(table: Table) -> Column:
    return F.expr(table.partition).cast("string")


def _new_data_folder(table: Table) -> str:
    return f"{table.name}/{uuid.uuid4().hex}"
