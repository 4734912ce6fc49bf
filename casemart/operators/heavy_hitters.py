"""Heavy-hitter detection: find frequent keys without counting every rare key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.scratch import checkpoint

STAGES = 3
# This many counters per possible heavy key limits each stage's false positive rate to 1 in 16.
COUNTERS_PER_HEAVY_KEY = 16


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return the keys that account for at least ``share`` of the rows, with their exact ``count``.

    Uses a multistage filter (Estan and Varghese, 2002). The first pass counts rows in fixed-size
    tables of hash buckets. A heavy key's bucket reaches the threshold in every stage, so the second
    pass counts only the keys that pass all stages. There are no false negatives.
    """
    num_buckets = math.ceil(COUNTERS_PER_HEAVY_KEY / share)
    bucket_exprs = [
        stage * num_buckets
        + F.pmod(F.xxhash64(F.lit(stage), *keys), F.lit(num_buckets))
        for stage in range(STAGES)
    ]
    buckets_df = df.select(F.explode(F.array(*bucket_exprs)).alias("slot"))
    bucket_counts_df = checkpoint(buckets_df.groupBy("slot").count())
    total_rows = bucket_counts_df.agg(F.sum("count") / STAGES).scalar()
    is_heavy = F.col("count") / total_rows >= share

    # Each stage's counts sum to the row count, so at most STAGES / share buckets are heavy.
    heavy_buckets_df = F.broadcast(bucket_counts_df.where(is_heavy).select("slot"))
    candidates_df = df.select(*keys)
    for bucket_expr in bucket_exprs:
        candidates_df = candidates_df.join(
            heavy_buckets_df, bucket_expr == F.col("slot"), "left_semi"
        )
    return candidates_df.groupBy(*keys).count().where(is_heavy)
