"""A streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemart.schemas import Table
from casemart.session import configured
from casemart.sources.store import Batch, Snapshot
from casemart.sources.warehouse import ApplyFn, apply_once

# Jobs that append compact their small files after this many batches.
BATCHES_PER_COMPACTION = 30

# Every state partition is checkpointed each batch, so use only a few for a few thousand aggregates.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# Keep state that grows with the data on disk rather than on the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """The target store and trigger interval of a streaming job.

    With an ``interval`` such as ``"5 minutes"`` the job runs until it is stopped. Without one, it
    processes the available data and exits. The checkpoint is kept inside the store, so the two stay
    consistent and a restarted job resumes where it left off. A store supports one job at a time.
    """

    root: str
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        apply_fn: ApplyFn,
        output_mode: str = "append",
        conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Commit ``apply_fn(txn, batch_df)`` for each batch. ``conf`` applies to this job only."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids are only unique within a query, whose id is stable across restarts.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if not apply_once(
                batch_df, self.root, Batch(f"{name}:{query_id}", batch_id), apply_fn
            ):
                # Already committed before a restart, but it must still run to update Spark's state.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        # A query keeps a copy of the session configuration it was started with.
        with configured(stream.sparkSession, conf or {}):
            return writer.start(checkpointLocation=f"{self.root}/_progress/{name}")

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table as of the last committed batch."""
        return Snapshot(spark, self.root).read(table)
