"""Reproducible random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.joins import lookup_join
from casemart.operators.ranking import top_n_rows
from casemart.scratch import materialize


def sampling_hash(id_col: str, seed: int) -> Column:
    """Return a non-negative pseudorandom hash that depends only on the row ID and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all rows of a smaller one. Strata must be non-null.

    ``weight`` is the number of input rows that each sampled row represents. The rows with the
    lowest hashes are selected. A first pass builds a log2 histogram of the hashes to find the exact
    cutoff bucket, so only about twice ``sample_size`` rows per stratum need sorting.
    """
    hashed_df = df.withColumn("_ticket", sampling_hash(id_col, seed))
    hashed_df = hashed_df.withColumn(
        "_magnitude", F.floor(F.log2(F.col("_ticket") + 1.0))
    )

    window = Window.partitionBy(*strata).orderBy("_magnitude")
    cutoffs_df = materialize(
        hashed_df.groupBy(*strata, "_magnitude")
        .count()
        .withColumn("_lower", F.sum("count").over(window) - F.col("count"))
        .groupBy(*strata)
        .agg(
            F.max(F.when(F.col("_lower") < sample_size, F.col("_magnitude"))).alias(
                "_reach"
            ),
            (F.sum("count") / F.least(F.sum("count"), F.lit(sample_size))).alias(
                "weight"
            ),
        )
    )
    candidates_df = lookup_join(hashed_df, cutoffs_df, strata).where(
        F.col("_magnitude") <= F.col("_reach")
    )
    sample_df = top_n_rows(
        candidates_df, ["_ticket", id_col], sample_size, within=strata
    )
    return sample_df.select(*df.columns, "weight")
