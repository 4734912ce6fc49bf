"""Strategies for merging incoming rows into an existing table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from casemart.functions.measures import sum_columns
from casemart.operators.joins import (
    with_hash_join_hint,
    lookup_join,
    prune_keys_above_max,
)
from casemart.scratch import materialize

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def sum_by_key(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that sums all non-key columns by key across existing and incoming rows."""

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        measure_cols = [name for name in existing_df.columns if name not in keys]
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*keys)
            .agg(*sum_columns(*measure_cols))
        )

    return merge


def replace_by_key(keys: Sequence[str]) -> MergeStrategy:
    """Return an upsert strategy: incoming rows replace all existing rows with the same key."""

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        # Materialize the keys so that their size is known and the join can avoid a sort.
        keys_df = materialize(
            prune_keys_above_max(incoming_df.select(*keys), existing_df).distinct()
        )
        unchanged_df = lookup_join(
            existing_df, with_hash_join_hint(existing_df, keys_df), keys, "left_anti"
        )
        return unchanged_df.unionByName(incoming_df)

    return merge
