"""Aggregation over high-cardinality keys, with a bounded number of groups per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import HOT_KEY_SHARE, SAMPLE_FRACTION, fits_in_one_task

# This many groups use a few tens of megabytes of memory.
GROUPS_PER_TASK = 150_000
# Above this average group size, map-side aggregation saves enough to justify its memory cost.
MAX_ROWS_PER_GROUP = 3


def aggregate_small_groups(
    rows: DataFrame, keys_df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute ``rows.groupBy(*keys_df.columns).agg(*agg_exprs)`` for nearly unique keys.

    Spark's map-side partial aggregation barely reduces such data and fills task memory. Instead,
    the rows are repartitioned first, with a partition count based on the number of groups. Partial
    aggregation is still used for hot keys, and for all keys if the groups turn out to be large.

    ``keys_df`` holds the key columns of ``rows``, or of similar data that is cheaper to read. It
    affects only the plan, never the result.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys_df.columns).agg(*agg_exprs)

    if fits_in_one_task(keys_df):
        return aggregate(rows)
    key_hash = F.xxhash64(*keys_df.columns)
    num_groups, rows_per_group, hot_hashes = _estimate_group_stats(keys_df, key_hash)
    if num_groups <= GROUPS_PER_TASK or rows_per_group > MAX_ROWS_PER_GROUP:
        return aggregate(rows)

    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(num_groups / GROUPS_PER_TASK))
    is_hot = key_hash.isin(hot_hashes)
    non_hot_df = aggregate(
        rows.where(~is_hot).repartition(num_partitions, *keys_df.columns)
    )
    return (
        non_hot_df.unionByName(aggregate(rows.where(is_hot)))
        if hot_hashes
        else non_hot_df
    )


def _estimate_group_stats(
    keys_df: DataFrame, key_hash: Column
) -> tuple[float, float | None, list[int]]:
    """Estimate the count and mean size of the non-hot groups, and list the hot key hashes.

    Group statistics come from sampling whole groups; hot keys come from sampling individual rows.
    """
    in_group_sample = F.pmod("key", round(1 / SAMPLE_FRACTION)) == 0
    sample_df = (
        keys_df.select(
            key_hash.alias("key"), (F.rand(0) < SAMPLE_FRACTION).alias("is_drawn")
        )
        .where(in_group_sample | F.col("is_drawn"))
        .groupBy("key")
        .agg(F.count("*").alias("size"), F.count_if("is_drawn").alias("drawn"))
    )
    is_hot = F.col("drawn") / SAMPLE_FRACTION > HOT_KEY_SHARE * GROUPS_PER_TASK
    group_size = F.when(in_group_sample & ~is_hot, F.col("size"))
    hot_hashes = F.collect_list(F.when(is_hot, F.col("key")))
    return sample_df.agg(
        F.count(group_size) / SAMPLE_FRACTION, F.avg(group_size), hot_hashes
    ).first()
