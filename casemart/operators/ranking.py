"""Row numbering and ranking that never sort a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.measures import percent, sum_or_zero
from casemart.operators.joins import fits_in_one_task
from casemart.scratch import checkpoint

# Expressions to sort by, all ascending.
SortOrder = Sequence[Column | str]

# Number of salt buckets per group in the first, parallel ranking pass.
NUM_SALT_BUCKETS = 256


def descending_order(value_col: str, *tie_breakers: str) -> SortOrder:
    return [-F.col(value_col), *tie_breakers]


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as the bigint column ``output_col``.

    A global window sorts in a single task, so it is used only when the input is known to be tiny.
    Other inputs are range-partitioned, then sorted and numbered in parallel. Only per-partition
    statistics are collected, to offset each partition's numbers by the rows that precede it.
    """
    if fits_in_one_task(df):
        window = Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
        return df.coalesce(1).withColumn(
            output_col, F.row_number().over(window).cast("bigint")
        )

    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    row_number = F.col("_serial") + F.lit(offsets)[F.col("_range")]
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_serial")


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add the row number from :func:`number_rows` as a leading int column, for display."""
    return number_rows(df, order_by, output_col).select(
        F.col(output_col).cast("int"), *df.columns
    )


def with_position_single_partition(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Lazy, single-task :func:`with_position` for inputs bounded by a row limit or date range."""
    entry = F.struct(F.struct(*order_by), F.struct(*df.columns).alias("row"))
    collected_df = df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    exploded_df = collected_df.select(F.posexplode("entries.row").alias("index", "row"))
    return exploded_df.select((F.col("index") + 1).alias(output_col), "row.*")


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a 1-based ``position``.

    Each task keeps only its local top rows before the shuffle.
    """
    if not within:
        return with_position_single_partition(
            df.orderBy(*order_by).limit(limit), order_by
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark does not apply a group limit this large before the shuffle, so limit per salt bucket.
        salted_window = Window.partitionBy(*within, _salt(*df.columns)).orderBy(
            *order_by
        )
        df = df.withColumn("position", F.row_number().over(salted_window))
        df = df.where(F.col("position") <= limit)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def top_n_with_remainder(
    df: DataFrame,
    label_col: str,
    value_col: str,
    limit: int,
    remainder_label: str,
    within: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return the ``limit`` largest values plus one row summing the rest, as for a pie chart.

    The remainder always has position ``limit + 1``, is 0 if no rows remain, and is never merged
    with an input row of the same label. ``share_pct`` is each row's percentage of its group total.
    For empty input without ``within``, ``keep_empty`` controls whether the zero remainder is kept.
    """
    # Keep only each salt bucket's top rows, so a group collects at most NUM_SALT_BUCKETS * limit.
    order_by = descending_order(value_col, label_col)
    salted_window = Window.partitionBy(*within, _salt(label_col)).orderBy(*order_by)
    is_candidate = F.col("_competes")
    candidate = F.struct(F.struct(*order_by), label_col, value_col)
    grouped_df = (
        df.withColumn("_competes", F.row_number().over(salted_window) <= limit)
        .groupBy(*within)
        .agg(
            F.sort_array(F.collect_list(F.when(is_candidate, candidate))).alias(
                "_ranked"
            ),
            sum_or_zero(F.when(~is_candidate, F.col(value_col))).alias("_unranked"),
            F.sum(value_col).alias("_whole"),
        )
    )
    if not keep_empty:
        grouped_df = grouped_df.dropna(subset="_whole")

    def build_row(position: Column, label: Column, value: Column) -> Column:
        share = percent(value, F.col("_whole")).alias("share_pct")
        return F.struct(
            position.alias("position"),
            label.alias(label_col),
            value.alias(value_col),
            share,
        )

    top_rows = F.transform(
        F.slice("_ranked", 1, limit),
        lambda row, i: build_row(i + 1, row[label_col], row[value_col]),
    )
    remaining_rows = F.slice("_ranked", limit + 1, NUM_SALT_BUCKETS * limit)
    remainder_total = F.aggregate(
        remaining_rows, "_unranked", lambda acc, row: acc + row[value_col]
    )
    remainder_row = build_row(F.lit(limit + 1), F.lit(remainder_label), remainder_total)
    return grouped_df.select(*within, F.inline(F.array_append(top_rows, remainder_row)))


def _salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALT_BUCKETS))
