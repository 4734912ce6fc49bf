"""Connected components by contraction, for graphs that are mostly small stars and cliques.

Each task contracts its partition of the edges into stars. When tasks assign a node to different
roots, those roots form a much smaller graph, which is contracted at the next level. Each level
costs one shuffle, in which even the highest-degree node has only one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import tasks
from casemart.operators.joins import lookup_join
from casemart.scratch import materialize

EDGES_PER_TASK = 1 << 19
# An arbitrary odd multiplier, whose powers permute the node order differently at each level.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column bigint edge list with its component's ``root``."""
    levels = []
    while True:
        contract = partial(_contract_partition, len(levels), edges_per_task)
        assignments = materialize(
            tasks.map_partitions(contract, edges, "node bigint, root bigint")
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots"))
        )
        levels.append(assignments.select("node", "root"))
        conflicting_roots = F.array_remove("roots", F.col("root"))
        edges = assignments.select("root", F.explode(conflicting_roots).alias("rival"))
        num_partitions = -(-edges.count() // edges_per_task)
        if not num_partitions:
            break
        edges = (
            edges.repartition(num_partitions, "rival")
            if num_partitions > 1
            else edges.coalesce(1)
        )

    roots = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(level, roots.toDF("root", "final"), ["root"], "left")
        roots = materialize(
            joined.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def _contract_partition(
    level: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= limit:
            yield _contract(level, np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _contract(level, np.hstack(edge_buffer))


def _contract(level: int, edges: np.ndarray) -> tasks.Columns:
    """Link each root to its smallest neighbour and compress paths until no edge joins two trees."""
    multiplier = pow(_HASH_MULTIPLIER, level + 1, 2**64)
    keys, endpoints = np.unique(
        edges.view(np.uint64) * np.uint64(multiplier), return_inverse=True
    )
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(keys))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    nodes = (keys * np.uint64(pow(multiplier, -1, 2**64))).view(np.int64)
    return {"node": nodes, "root": nodes[parents]}
