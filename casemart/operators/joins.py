"""Joins against lookup tables that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A well-compressed file can hold millions of keys, so all but the smallest tables are counted.
MAX_BROADCAST_ROWS = 1_000_000
SKIP_COUNT_MAX_BYTES = 1_000_000
# A hash join cannot spill, so each build-side partition is limited to a few tens of megabytes.
MAX_HASH_JOIN_ROWS = 250_000
# As in Spark's planner, a hash join needs a probe side this many times larger than the build side.
HASH_JOIN_FACTOR = 3
# Fraction of rows sampled to detect hot keys. It affects only partition balance, never the result.
SAMPLE_FRACTION = 0.01
# A key is hot if it would fill more than this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.25


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per join key.

    If the lookup table is within the session's broadcast threshold, Spark broadcasts it and ``df``
    is not shuffled. Otherwise both sides are shuffled and hot keys are salted: their rows are
    spread across partitions, and the matching lookup row is replicated for each salt value.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. To save a pass over the data,
    provide precomputed ``key_counts`` with the join keys and their row ``count``.
    """
    join_keys = list(join_keys)
    lookup_bytes = _estimated_bytes(lookup_df)
    if lookup_bytes <= _broadcast_limit(lookup_df.sparkSession):
        if (
            lookup_bytes <= SKIP_COUNT_MAX_BYTES
            or lookup_df.count() <= MAX_BROADCAST_ROWS
        ):
            return df.join(lookup_df, join_keys, how)
        lookup_df = lookup_df.hint("merge")

    if key_counts is None:
        key_counts = (
            df.select(*join_keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(*join_keys)
            .count()
        )
    # Hash the join key so that one predicate handles composite keys and keys with nulls.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    )
    salt_counts = _compute_salt_counts(key_counts, key_hash)
    if not salt_counts:
        return df.join(lookup_df, join_keys, how)

    # Derive the salt from the input partition ID: unlike a random number it is stable across task
    # retries, and unlike a row hash it spreads out duplicate rows.
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), max(salt_counts.values())
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_hash_join_hint(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Hint ``build_df``, which has one row per key, for a shuffle hash join with ``probe_df``.

    Each task then holds its build-side partition in memory instead of sorting both sides. No hint
    is added if ``build_df`` can be broadcast or is too large to hash safely.
    """
    spark = build_df.sparkSession
    build_bytes = _estimated_bytes(build_df)
    if build_bytes <= _broadcast_limit(
        spark
    ) or HASH_JOIN_FACTOR * build_bytes > _estimated_bytes(probe_df):
        return build_df
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        build_bytes <= SKIP_COUNT_MAX_BYTES * num_tasks
        or build_df.count() <= MAX_HASH_JOIN_ROWS * num_tasks
    ):
        return build_df.hint("shuffle_hash")
    return build_df


def prune_keys_above_max(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Drop keys that cannot match because they exceed the maximum of ``df`` in some key column.

    The maximums are collected so that they can be pushed down to the ``keys_df`` scan as literals.
    """
    max_values = df.agg(*map(F.max, keys_df.columns)).first()
    for col_name, max_value in zip(keys_df.columns, max_values, strict=True):
        keys_df = keys_df.where(F.col(col_name) <= F.lit(max_value))
    return keys_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a broadcast semi join, if ``keys_df`` is small enough to broadcast.

    This is only an optimization for a later join on the same keys. A filter does not lower the
    optimizer's size estimate, so keys selected from a large table have to be counted.
    """
    if _broadcast_limit(keys_df.sparkSession) < 0:
        return df
    if not fits_in_one_task(keys_df) and keys_df.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether plan statistics show that ``df`` fits in one task, without running a job."""
    return _estimated_bytes(df) <= min(
        SKIP_COUNT_MAX_BYTES, _broadcast_limit(df.sparkSession)
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for broadcast decisions, which PySpark does not expose."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _compute_salt_counts(key_counts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to the number of salt values needed to remove its skew.

    A hot key has more than ``1 / max_hot_keys`` of the rows, so fewer than ``max_hot_keys`` entries
    are collected regardless of data size.
    """
    max_hot_keys = (
        int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / HOT_KEY_SHARE
    )
    total_rows = key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(F.col("count") * max_hot_keys / total_rows).alias("pieces")
    return dict(
        key_counts.select(key_hash, num_salts).where(F.col("pieces") > 1).collect()
    )
