"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document, and a label model converts the votes into
probabilities. These soft labels train a logistic regression on hashed text features, which can
learn signs of low quality that the heuristics miss and does not need them at inference time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import ragged, tasks
from casemart.llm.documents import valid_text
from casemart.llm.label_model import logistic
from casemart.llm.quality_rules import RULES, Rule, fit_rules, quality_probability
from casemart.llm.text_signals import text_signals
from casemart.llm.words import Words, characters_where
from casemart.llm.workspace import workspace
from casemart.scratch import materialize

FEATURE_BITS = 18
MAX_TRAINING_TEXTS = 24_000
# Oversample to allow for error in the approximate distinct count that sets the sampling fraction.
OVERSAMPLING = 1.25
TEXTS_PER_SHARD = 3_000
EPOCHS = 3
STEPS_PER_EPOCH = 400
TEXTS_PER_STEP = 16
LEARNING_RATE = 2.0
# Fibonacci hashing: 2**64 divided by the golden ratio. Spreads small codes over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityScorer:
    """Logistic regression model with a weight for each of ``2 ** FEATURE_BITS`` hashed features."""

    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features, values, offsets = hashed_features(texts)
        logits = np.bincount(
            ragged.row_numbers(offsets), self.weights[features] * values, len(texts)
        )
        return pa.array(np.where(np.diff(offsets) > 0, logistic(logits), 0.0))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(pa.table({"weights": [self.weights]})).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityScorer":
        return cls(np.array(spark.read.parquet(path).first()["weights"], np.float32))


def classify_quality(
    docs: DataFrame, scorer: QualityScorer | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (``quality_score >= min_score``) to every row.

    If no ``scorer`` is given, one is trained on ``docs`` first. Scoring needs no shuffle.

    Null and empty texts score 0. Ids are not used, so they may be null or duplicated, and identical
    texts get identical scores. Empty input gives an empty result. Existing columns of the same name
    are overwritten.
    """
    scorer = scorer or train_scorer(docs)
    scored = docs.withColumn(
        "quality_score", tasks.map_texts(scorer.score, valid_text(), "double")
    )
    return scored.withColumn("kept", F.col("quality_score") >= min_score)


def train_scorer(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_training_texts: int = MAX_TRAINING_TEXTS,
) -> QualityScorer:
    """Fit the label model on all documents and the scorer on up to ``max_training_texts`` of them.

    The sample is the distinct texts with the smallest hashes, so duplicates count once and training
    is reproducible. Gradient descent runs on shards of the sample in parallel, and their weights
    are averaged after each epoch (McDonald, Hall and Mann, 2010).
    """
    model = fit_rules(docs, text_signals(), rules)
    label = quality_probability(text_signals(), model, rules)
    features = tasks.map_texts(
        _feature_lists, F.col("text"), "features array<int>, strengths array<float>"
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    with workspace(docs.sparkSession):
        examples = materialize(
            _sample_distinct_texts(docs, max_training_texts)
            .select("draw", label.alias("label"), features.alias("hashed"))
            .select("draw", "label", "hashed.*")
        )
        n_shards = -(-examples.count() // TEXTS_PER_SHARD)
        sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        for epoch in range(EPOCHS if n_shards else 0):
            train_shard = partial(_descend, weights, epoch)
            deltas = tasks.map_groups(
                train_shard, sharded, ["shard"], "feature int, change float"
            )
            totals = (
                deltas.groupBy("feature").agg(F.sum("change").alias("change")).toArrow()
            )
            weights[totals["feature"].to_numpy()] += (
                totals["change"].to_numpy() / n_shards
            )
    return QualityScorer(weights)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature vectors as CSR indices, values and offsets.

    Each word contributes to three features: the word itself, its shape, and its frequency crossed
    with the text length. A feature's value is the square root of the fraction of words with it.
    """
    words = Words.of(texts)
    freq_codes = (
        _magnitude(words.occurrences()) << 6 | _magnitude(words.counts)[words.rows]
    )
    codes = [
        words.hashes(),
        2 * _word_shape_codes(words)[words.ids],
        2 * freq_codes + 1,
    ]
    hashed = (
        np.stack(codes) * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int64)
    packed_keys, counts = np.unique(
        words.rows << FEATURE_BITS | hashed, return_counts=True
    )
    rows, features = np.divmod(packed_keys, 1 << FEATURE_BITS)
    values = np.sqrt(counts / words.counts[rows])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return features.astype(np.int32), values.astype(np.float32), offsets


def _word_shape_codes(words: Words) -> np.ndarray:
    """Encode each distinct word's log-scale counts of letters, capitals, digits and others."""
    letters, capitals, digits = (
        words.count_characters(characters_where(predicate))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_numeric)
    )
    others = pc.utf8_length(words.vocabulary).to_numpy() - letters - digits
    counts = (letters, capitals, digits, others)
    return sum(_magnitude(count) << 6 * i for i, count in enumerate(counts))


def _magnitude(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1].astype(np.uint64)


def _feature_lists(texts: pa.Array) -> pa.StructArray:
    features, values, offsets = hashed_features(texts)
    arrays = [
        ragged.to_list_array(features, offsets),
        ragged.to_list_array(values, offsets),
    ]
    return pa.StructArray.from_arrays(arrays, ["features", "strengths"])


def _sample_distinct_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample distinct texts by hash, using an approximate count to filter before the shuffle."""
    text_hash = F.col("draw")
    hashed = docs.select(valid_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    (n_distinct,) = hashed.agg(F.approx_count_distinct(text_hash)).first()
    rate = OVERSAMPLING * size / max(n_distinct, 1)
    sample = materialize(
        hashed.where(text_hash / 2.0**64 + 0.5 <= rate).dropDuplicates(["draw"])
    )
    (max_hash,) = (
        sample.select(text_hash)
        .sort(text_hash)
        .limit(size)
        .agg(F.max(text_hash))
        .first()
    )
    return sample.where(text_hash <= F.lit(max_hash))


def _descend(start: np.ndarray, epoch: int, shard: pa.RecordBatch) -> tasks.Columns:
    """Run mini-batch SGD on one shard's cross-entropy loss and return the weight deltas."""
    features, offsets = ragged.flat_values(shard["features"])
    values, _ = ragged.flat_values(shard["strengths"])
    labels = shard["label"].to_numpy()
    lengths = np.diff(offsets)
    order = np.random.default_rng(epoch).permutation(
        np.argsort(shard["draw"].to_numpy())
    )

    weights = start.astype(np.float64)
    for batch in np.resize(order, (STEPS_PER_EPOCH, TEXTS_PER_STEP)):
        indices = ragged.ranges(offsets[batch], lengths[batch])
        rows = np.repeat(np.arange(TEXTS_PER_STEP), lengths[batch])
        logits = np.bincount(
            rows, weights[features[indices]] * values[indices], TEXTS_PER_STEP
        )
        steps = LEARNING_RATE / TEXTS_PER_STEP * (labels[batch] - logistic(logits))
        np.add.at(weights, features[indices], steps[rows] * values[indices])
    updated = np.flatnonzero(weights != start)
    return {"feature": updated, "change": (weights - start)[updated].astype(np.float32)}
