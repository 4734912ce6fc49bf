"""Mix sources to target weights using only DataFrame operations.

A source whose target exceeds its size is upsampled in whole epochs. The remaining budget is filled
by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality, and documents are selected in ascending key
order until their cumulative size reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.documents import document_key, unique_column_name, word_count
from casemart.llm.workspace import workspace
from casemart.operators.joins import lookup_join
from casemart.operators.ranking import number_rows
from casemart.scratch import materialize

# Keys are stored as KEY_RESOLUTION * log(key), and the floor of that is the bucket id. For any
# quality values, a bucket is expected to hold at most 1 / (e * KEY_RESOLUTION) of its source.
KEY_RESOLUTION = 1024
MIN_QUALITY, MAX_QUALITY = 1e-12, 1e12
# Settings for prose_quality: characters that are rare in prose, the fraction of them that halves a
# text's weight, and the minimum length for full weight.
NOISE_PATTERN = r"[#*$%&|<>!]"
HALVING_NOISE_SHARE = 0.02
FULL_WEIGHT_BYTES = 300


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each row's number of ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight`` columns; unlisted sources get no copies. The total
    budget is ``total_share`` times the corpus size. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources. Documents are never
    split, so a source misses its target by at most half a document. ``size`` defaults to the word
    count and ``quality`` to :func:`prose_quality`. The mix is deterministic for a given ``seed``
    and input rows.

    A null source is treated as a separate source. A null size, or a null or empty text, has size 0.
    Rows with a null, NaN or non-positive quality are sampled last. Ids may be null. Duplicate rows
    get the same key, and rows with tied keys are selected or skipped together, as if they were one
    document. Empty input gives an empty result. Existing columns of the same name are overwritten.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    key = _sampling_key(prose_quality() if quality is None else quality, seed)
    draw = F.struct(
        _source_join_key().alias("origin"), size.alias("size"), key.alias("key")
    )
    with workspace(docs.sparkSession) as persist:
        draws = materialize(docs.select(draw.alias("draw")).select("draw.*"))
        sources = _with_targets(
            _aggregate_sources(draws, weights), total_share, max_epochs
        )
        plans = persist(
            sources.join(_compute_cutoffs(draws, sources), "origin", "left")
        )

    join_key = unique_column_name(docs, "origin")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(
        F.col("origin").alias(join_key),
        F.struct("source_size", "target", "epochs", "cutoff").alias(plan_col),
    )
    sampled_copies = F.when(key < F.col(plan_col)["cutoff"], 1).otherwise(0)
    new_columns = {
        "size": size,
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": F.col(plan_col)["epochs"] + sampled_copies,
    }
    joined = lookup_join(
        docs.withColumn(join_key, _source_join_key()), plans, [join_key]
    )
    return joined.withColumns(new_columns).drop(join_key, plan_col)


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by a 1-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mixed_docs.withColumn("epoch", F.explode(epochs))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = number_rows(sources, [F.isnull("source"), "source"], "position")
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("position") - 1) % len(cycle)].alias("weight")
    )


def prose_quality() -> Column:
    """Return a cheap quality weight from 0 to 1 that penalises very short or symbol-heavy text."""
    length = F.octet_length("text")
    noise_ratio = F.try_divide(F.regexp_count("text", F.lit(NOISE_PATTERN)), length)
    return F.least(length / FULL_WEIGHT_BYTES, F.lit(1.0)) / (
        1 + noise_ratio / HALVING_NOISE_SHARE
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(seed)), 12) + 0.5
    ) / 2**52
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return KEY_RESOLUTION * F.log(-F.log(uniform) / F.least(weight, F.lit(MAX_QUALITY)))


def _aggregate_sources(draws: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    weights_by_source = weights.where(weight > 0).groupBy(
        _source_join_key().alias("origin")
    )
    weighted = sizes.join(
        weights_by_source.agg(F.sum(weight).alias("weight")), "origin", "left"
    )
    return materialize(weighted.fillna(0.0, "weight"))


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, split into whole ``epochs`` and a remaining ``budget``.

    Uses water-filling: the size per unit of weight increases until no more sources reach their cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    scale = 0.0
    while True:
        capped = scale * weight >= cap
        remaining = total_share * F.sum(size) - F.sum(
            F.when(capped, cap).otherwise(0.0)
        )
        (new_scale,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            break
        scale = new_scale
    target = F.least(scale * weight, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "budget": target - epochs * size}
    )


def _compute_cutoffs(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the ``cutoff`` below which keys are selected, for each source with a budget.

    To avoid sorting a whole source in one task, the running total of sizes is computed in two
    stages: first by bucket, then by key within the bucket that exhausts the budget.
    """
    size, budget = F.col("size"), F.col("budget")
    draws = draws.withColumn("bucket", F.floor("key"))
    buckets = draws.groupBy("origin", "bucket").agg(F.sum(size).alias("size"))
    cutoff_buckets = materialize(
        buckets.join(sources.select("origin", "budget"), "origin")
        .withColumn("budget", budget - _cumulative_size_before("bucket"))
        .where((budget > 0) & (budget <= size))
        .drop("size")
    )
    keys = lookup_join(draws, cutoff_buckets, ["origin", "bucket"])
    min_excluded_key = F.min(F.when(F.col("midpoint") > budget, F.col("key")))
    return (
        keys.groupBy("origin", "bucket", "budget", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("midpoint", _cumulative_size_before("key") + size / 2)
        .groupBy("origin")
        .agg(F.coalesce(min_excluded_key, F.max("bucket") + 1.0).alias("cutoff"))
    )


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("origin").orderBy(order_col)) - F.col(
        "size"
    )
