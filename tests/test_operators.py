"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.operators.components import connected_components
from casemart.operators.heavy_hitters import find_heavy_hitters
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import (
    descending_order,
    number_rows,
    top_n_rows,
    top_n_with_remainder,
)
from casemart.operators.sampling import sampling_hash, stratified_sample
from casemart.operators.sessions import merge_sessions
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_df


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END")
    return spark.range(60_000, numPartitions=32).withColumn("key", key)


@pytest.fixture
def keyed_table(spark):
    return spark.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("payload")
    )


@pytest.mark.parametrize(
    ("table_rows", "limit", "is_broadcast"),
    [
        (900, "10m", True),
        (900, "1k", False),
        (200_000, "10m", True),
        (1_100_000, "100m", False),
    ],
)
def test_lookup_table_is_broadcast_only_within_byte_and_row_limits(
    spark, configure, capsys, skewed_rows, table_rows, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_join(
        skewed_rows, spark.range(table_rows).toDF("key"), ["key"], "left"
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) is is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed_rows, keyed_table, how):
    salted_df = lookup_join(skewed_rows, keyed_table, ["key"], how)
    unsalted_df = skewed_rows.join(keyed_table, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(rows_of(salted_df)) == Counter(rows_of(unsalted_df))


def test_salted_join_distributes_hot_and_null_keys(
    configure, no_broadcast, many_tasks, skewed_rows, keyed_table
):
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = lookup_join(skewed_rows, keyed_table, ["key"], "left")
    partition_sizes = Counter(
        partition
        for partition, _ in rows_of(joined_df, F.spark_partition_id(), "payload")
    )
    assert max(partition_sizes.values()) < 0.1 * partition_sizes.total()


def test_hot_keys_match_across_integer_types(no_broadcast, skewed_rows, keyed_table):
    int_key_df = skewed_rows.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(int_key_df, keyed_table, ["key"]).count()
        == int_key_df.join(keyed_table, "key").count()
    )


@pytest.mark.parametrize("tiny_up_to", [-1, 10**6])
@given(st.lists(st.tuples(st.integers(-3, 3), st.text(max_size=2)), max_size=200))
def test_row_numbers_match_sort_order(spark, many_tasks, configure, tiny_up_to, rows):
    configure("spark.sql.autoBroadcastJoinThreshold", tiny_up_to)
    df = make_df(spark, "value int, name string", rows).repartition(3)
    numbered_df = number_rows(df, descending_order("value", "name"), "number")
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(expected, start=1)]
    )


def test_row_numbering_is_distributed_across_partitions(spark, many_tasks):
    numbered_df = number_rows(spark.range(200_000), descending_order("id"), "number")
    assert numbered_df.where("id + number <> 200000").isEmpty()
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_rows_per_group(spark, limit):
    df = spark.range(4002).withColumn("team", (F.col("id") < 2).cast("int"))
    top_df = top_n_rows(df, descending_order("id"), limit, within=["team"])
    expected = [(4002 - position, 0, position) for position in range(1, limit + 1)]
    assert_same_rows(top_df, [*expected, (1, 1, 1), (0, 1, 2)])


@given(st.lists(st.integers(-5, 50), max_size=3000))
def test_top_n_with_remainder_keeps_top_rows_and_preserves_totals(spark, amounts):
    rows = [
        (index % 2, f"n{index}", float(amount))
        for index, amount in enumerate(amounts * 40)
    ]
    df = make_df(spark, "pie int, name string, amount double", rows)
    expected = []
    for group_id in {row[0] for row in rows}:
        ranked = sorted(
            (-amount, name)
            for row_group_id, name, amount in rows
            if row_group_id == group_id
        )
        expected += [
            (group_id, i + 1, name, -neg_amount)
            for i, (neg_amount, name) in enumerate(ranked[:5])
        ]
        expected.append(
            (
                group_id,
                6,
                "rest",
                -math.fsum(neg_amount for neg_amount, _ in ranked[5:]),
            )
        )
    result_df = top_n_with_remainder(df, "name", "amount", 5, "rest", within=["pie"])
    assert_same_rows(result_df.drop("share_pct"), expected)


def test_row_matching_remainder_label_is_not_merged_into_remainder(spark):
    df = make_df(spark, "name string, amount double", [("rest", 3.0), ("a", 1.0)])
    result_df = top_n_with_remainder(df, "name", "amount", 5, "rest")
    assert_same_rows(
        result_df, [(1, "rest", 3.0, 75.0), (2, "a", 1.0, 25.0), (6, "rest", 0.0, 0.0)]
    )


@pytest.mark.parametrize("size", [1, 40, 5000])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, size):
    df = spark.range(3000).withColumn("stratum", F.floor(F.log1p("id")))
    strata = defaultdict(list)
    for row_id, stratum in rows_of(df.orderBy(sampling_hash("id", seed=7))):
        strata[stratum].append(row_id)
    expected = [
        (row_id, stratum, len(ids) / len(ids[:size]))
        for stratum, ids in strata.items()
        for row_id in ids[:size]
    ]
    assert_same_rows(stratified_sample(df, ["stratum"], "id", size, seed=7), expected)


def test_heavy_hitters_are_found_with_exact_counts(spark):
    counts = {
        "flood": 7000,
        "edge": 200,
        "under": 199,
        **{f"rare{n}": 1 for n in range(12_601)},
    }
    df = make_df(spark, "key string", [(key,) for key in Counter(counts).elements()])
    assert_same_rows(
        find_heavy_hitters(df, ["key"], share=0.01), [("flood", 7000), ("edge", 200)]
    )


def test_connected_components_of_long_chain_large_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(-500, 5000), 1300)
    chain = nodes[:300]
    star = nodes[300:1295]
    cycle = nodes[1295:]
    edges = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star]]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]])] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


@given(st.lists(st.integers(0, 120), min_size=4, max_size=40))
def test_incremental_session_merge_matches_full_merge(spark, hours):
    timestamps = [datetime(1969, 12, 30) + timedelta(hours=hour) for hour in hours]
    max_gap, expected = timedelta(hours=3), []
    for ts in sorted(timestamps):
        if expected and ts - expected[-1][2] <= max_gap:
            expected[-1] = ("k", expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append(("k", ts, ts, 1))

    def make_sessions(event_times):
        schema = "key string, first timestamp_ntz, last timestamp_ntz, size bigint"
        return make_df(spark, schema, [("k", ts, ts, 1) for ts in event_times])

    def merge(df):
        return merge_sessions(df, ["key"], "first", "last", max_gap)

    assert_same_rows(merge(make_sessions(timestamps)), expected)
    assert_same_rows(
        merge(
            merge(make_sessions(timestamps[::2])).union(make_sessions(timestamps[1::2]))
        ),
        expected,
    )
