"""Exact top-k inner product search for any number of queries and candidates.

Candidates are sorted by L2 norm and split into shards; queries are split into blocks. The
highest-norm candidates give each query a score threshold, so it is routed only to shards whose
norms are large enough to reach it. Each remaining (block, shard) pair is searched in one task (see
:mod:`casemart.llm.norm_buckets`), and the partial results are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import tasks
from casemart.llm.norm_buckets import MAX_BUCKET_ROWS, NO_SCORE, Search, Vectors
from casemart.operators.columns import with_column_once
from casemart.operators.ranking import number_rows, top_n_rows

BLOCK_ROWS = 8192
# Each shard returns a top-k list per query, so smaller shards would prune too few candidates.
MIN_SHARD_ROWS = 256
_RESULT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see :func:`quantize`. Ties are broken
    by the smaller id. ``skip_own_id`` excludes candidates with the same id as the query.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are
    zero-padded. Duplicate rows are treated as separate queries or candidates. Scores are clamped
    to the bigint range. If there are fewer than ``k`` candidates, all are returned, and an empty
    input produces an empty result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    candidates_with_norm = _filter_valid_vectors(candidates).withColumn(
        "length", F.sqrt(squared_norm)
    )
    ranked_candidates = number_rows(
        candidates_with_norm, [-F.col("length"), "vec_id"], "position"
    )
    numbered_queries = number_rows(_filter_valid_vectors(queries), ["vec_id"], "query")
    n_blocks = -(-numbered_queries.count() // block_rows)
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = rows_per_shard(
        ranked_candidates.count(), n_blocks, partitions, block_rows
    )

    # Only one bucket of vectors and one norm per shard are collected to the driver.
    position = F.col("position") - 1
    top_by_norm = (
        ranked_candidates.where(position < MAX_BUCKET_ROWS)
        .select("vec_id", "vector")
        .toArrow()
    )
    shard_max_norms = (
        ranked_candidates.where(position % shard_rows == 0).select("length").toArrow()
    )
    routed_queries = tasks.map_batches(
        partial(
            _route_queries,
            top_by_norm,
            np.sort(shard_max_norms["length"].to_numpy()),
            k,
            skip_own_id,
        ),
        numbered_queries,
        "query bigint, vec_id bigint, vector array<bigint>, floor bigint, shards bigint",
    )

    query_side = routed_queries.withColumn(
        "shard", _explode_range(F.col("shards"))
    ).withColumn("block", F.floor((F.col("query") - 1) / block_rows))
    candidate_side = ranked_candidates.select(
        "vec_id",
        "vector",
        F.floor(position / shard_rows).alias("shard"),
        _explode_range(F.lit(n_blocks).cast("bigint")).alias("block"),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = _search(block, shard, k, block["floor"].to_numpy(), skip_own_id)
        rows, ranks = np.nonzero(matches.scores != NO_SCORE)
        query_columns = block.select(["query", "vec_id"]).take(rows).columns
        results = [
            *query_columns,
            matches.ids[rows, ranks],
            matches.scores[rows, ranks],
        ]
        return pa.table(results, ["query", "query_id", "vec_id", "score"])

    cogrouped = query_side.groupBy("block", "shard").cogroup(
        candidate_side.groupBy("block", "shard")
    )
    sort_keys = [F.bitwise_not("score"), "vec_id"]
    top_matches = top_n_rows(
        cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA),
        sort_keys,
        k,
        within=["query"],
    )
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def rows_per_shard(
    n_candidates: int, n_blocks: int, partitions: int, limit: int = BLOCK_ROWS
) -> int:
    """Return a shard size, capped at ``limit``, that targets a (block, shard) pair per partition."""
    return min(max(-(-n_candidates * n_blocks // partitions), MIN_SHARD_ROWS), limit)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = with_column_once(
        df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector"),
        "vector",
        F.col("vector").cast("array<bigint>"),
    )
    return typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _explode_range(count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _route_queries(
    longest: pa.Table,
    shard_lengths: np.ndarray,
    k: int,
    skip_own_id: bool,
    batch: pa.RecordBatch,
) -> list[tasks.Columns]:
    """Add each query's score threshold, ``floor``, and the number of ``shards`` that may reach it."""
    queries = pa.Table.from_batches([batch])
    min_scores = _search(queries, longest, k, NO_SCORE, skip_own_id).scores[:, -1]
    query_norms = _to_vectors(queries, _max_dimension(queries)).lengths
    min_norms = min_scores / np.maximum(query_norms, 1) * (1 - 1e-9)
    shard_counts = len(shard_lengths) - np.searchsorted(shard_lengths, min_norms)
    return [
        dict(
            zip(batch.schema.names, batch.columns),
            floor=min_scores,
            shards=shard_counts,
        )
    ]


def _search(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    min_scores: np.ndarray | int,
    skip_own_id: bool,
) -> Search:
    dimension = max(_max_dimension(queries), _max_dimension(candidates))
    search = Search(_to_vectors(queries, dimension), k, min_scores, skip_own_id)
    return search.scan(_to_vectors(candidates, dimension))


def _max_dimension(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py() or 1


def _to_vectors(table: pa.Table, dimension: int) -> Vectors:
    return Vectors.of(
        table["vec_id"].combine_chunks(), table["vector"].combine_chunks(), dimension
    )
