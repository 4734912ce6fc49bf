import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.llm import norm_buckets, plain_sql, queries
from casemart.llm.norm_buckets import NO_SCORE, Search, Vectors
from casemart.llm.top_k import quantize, rows_per_shard, top_inner_products
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_vectors(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, 12))
    near_axes = noise + 10 * np.eye(12)[np.arange(count) % 12]
    vectors_by_kind = {
        "even": 100 * noise,
        "uneven": 50 * noise * rng.lognormal(sigma=1.5, size=(count, 1)),
        "clustered": noise + 200 * rng.choice([-1, 1], (60, 12))[np.arange(count) % 60],
        "axial": 1000 * near_axes / np.linalg.norm(near_axes, axis=1, keepdims=True),
        "tied": rng.integers(-1, 2, (count, 3)),
    }
    return vectors_by_kind[kind].astype(np.int64)


def search(kind: str) -> Search:
    candidates = Vectors(np.arange(3000), make_vectors(kind))
    return Search(candidates[::30], 5, NO_SCORE, skip_own_id=True).scan(candidates)


@pytest.mark.parametrize("kind", ["even", "uneven", "clustered", "axial", "tied"])
def test_scan_matches_full_matrix_product(kind):
    vectors, result = make_vectors(kind), search(kind)
    scores = vectors[::30] @ vectors.T
    scores[np.arange(100), np.arange(0, 3000, 30)] = NO_SCORE + 1
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert (result.ids == expected_ids).all()
    assert (result.scores == np.take_along_axis(scores, expected_ids, 1)).all()


def test_skewed_norms_prune_most_inner_products():
    assert search("uneven").products_computed < 0.1 * 100 * 3000


def test_coordinate_pruning_reduces_products_when_norms_are_similar(monkeypatch):
    products_with_pruning = search("axial").products_computed
    monkeypatch.setattr(norm_buckets, "COORDINATE_COSINE", 2)
    assert products_with_pruning < 0.5 * search("axial").products_computed


@pytest.mark.parametrize("kind", ["uneven", "clustered", "tied"])
def test_top_k_matches_brute_force_across_blocks_and_shards(spark, kind):
    rows = list(enumerate(make_vectors(kind, 1500).tolist()))
    query_rows = rows[::6]
    dfs = [spark.createDataFrame(data, SCHEMA) for data in (query_rows, rows)]
    assert_same_rows(
        top_inner_products(*dfs, k=3, block_rows=200),
        brute_force_top_k(query_rows, rows, 3),
    )


@pytest.mark.parametrize(
    "candidates, blocks, expected",
    [
        (0, 0, 256),
        (10_000, 1, 256),
        (200_000, 1, 1000),
        (200_000, 4, 4000),
        (10**9, 99, 8192),
    ],
)
def test_shard_size_targets_partition_count_within_bounds(candidates, blocks, expected):
    assert rows_per_shard(candidates, blocks, partitions=200) == expected


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-5]),
        (5, [2**40 + 1, 3, 9]),
    ]
    valid_rows += [(-6, [2**20 + 1, -1])]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA),
        "score",
        "rank",
        "length",
    )
    assert_same_rows(
        top_inner_products(df, df, k=9), brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_scores_saturate_on_overflow(spark):
    df = spark.createDataFrame([(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], SCHEMA)
    result = top_inner_products(df.where("vec_id = 1"), df)
    assert_same_rows(result, [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)])


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    for query_df, candidate_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(query_df, candidate_df).isEmpty()


def test_quantize_floors_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = spark.createDataFrame(zip(embeddings), "embedding array<float>")
    assert rows_of(df.select(quantize(F.col("embedding")))) == [
        ([128, -1],),
        *[(None,)] * 4,
    ]


def test_query_matches_sql(spark, small_dataset):
    result = queries.nearest_embeddings(spark, small_dataset)
    assert_matches_sql(result, small_dataset, plain_sql.NEAREST_EMBEDDINGS)
