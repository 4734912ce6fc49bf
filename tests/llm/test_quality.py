"""Tests for the label model and the quality rules and classifier built on it."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.llm import plain_sql, queries
from casemart.llm.documents import WORD_PATTERN
from casemart.llm.label_model import fit_label_model
from casemart.llm.quality_classifier import (
    QualityScorer,
    classify_quality,
    train_scorer,
)
from casemart.llm.quality_rules import judge_quality
from casemart.llm.text_signals import measure
from tests.comparison import assert_matches_sql, rows_of
from tests.llm import corpus

MIXED_QUALITY_TEXTS = [*map(corpus.prose, range(300)), *map(corpus.junk, range(80))]


def collect_kept_flags(result) -> list[bool]:
    return [kept for _, kept in sorted(rows_of(result, "doc_id", "kept"))]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*"abé#| \n\r\v\x1c\xa0", "a b a "])).map("".join)
    )
)
def test_signals_match_brute_force_counts(texts):
    for text, signals in zip(
        texts, measure(pa.array(["x", *texts])[1:]).to_pylist(), strict=True
    ):
        words = re.findall(WORD_PATTERN, text)
        lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": text.count("#") + text.count("|"),
            "n_letters": sum(map(str.isalpha, text)),
            "n_distinct_words": len(set(words)),
            "n_echoes": sum(
                word == next_word for word, next_word in zip(words, words[1:])
            ),
            "n_top_word": max(Counter(words).values(), default=0),
            "n_repeat_words": len(
                {start + offset for start in repeat_starts for offset in range(3)}
            ),
            "n_dup_lines": len(lines) - len(set(lines)),
        }
        assert expected.items() <= signals.items()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_bad = np.array([0.7, 0.9, 0.8, 0.4, 0.5])
    is_good = rng.random((30_000, 1)) < 0.7
    votes = is_good == (
        rng.random((30_000, 5)) < np.where(is_good, accuracy_on_good, accuracy_on_bad)
    )
    columns = [
        pa.array(column, mask=rng.random(len(column)) < 0.2) for column in votes.T
    ]
    model = fit_label_model(spark.createDataFrame(pa.table(columns, list("abcde"))))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_rules_drop_low_quality_texts_but_tolerate_one_negative_vote(spark):
    without_full_stops = corpus.prose(1000).replace(".", "")
    result = judge_quality(
        corpus.make_documents_df(spark, [*MIXED_QUALITY_TEXTS, without_full_stops])
    )
    assert collect_kept_flags(result) == [True] * 300 + [False] * 80 + [True]
    assert result.where("quality_probability < 0.5").count() == 80
    assert not result.where("NOT kept AND NOT base_failed").isEmpty()


def test_base_rule_threshold_boundaries(spark):
    words = corpus.prose(5, 100).split()
    half_repeated = words[:75] + words[:25]
    over_half_repeated = words[:74] + words[:26]
    texts = [
        " ".join(part)
        for part in (words[:49], words[:50], half_repeated, over_half_repeated)
    ]
    result = judge_quality(corpus.make_documents_df(spark, texts)).orderBy("doc_id")
    assert rows_of(result, "n_repeat_words", "base_failed") == [
        (0, True),
        (0, False),
        (50, False),
        (52, True),
    ]


@pytest.mark.parametrize("judge", [judge_quality, classify_quality])
class TestBothFilters:
    def test_keeps_entire_clean_corpus(self, spark, judge):
        assert all(
            collect_kept_flags(
                judge(corpus.make_documents_df(spark, MIXED_QUALITY_TEXTS[:60]))
            )
        )

    def test_drops_entire_low_quality_corpus(self, spark, judge):
        assert not any(
            collect_kept_flags(
                judge(corpus.make_documents_df(spark, MIXED_QUALITY_TEXTS[300:]))
            )
        )

    def test_edge_case_rows(self, spark, judge):
        good_rows = [
            (None, corpus.prose(1)),
            (2, corpus.prose(2)),
            (2, corpus.prose(2)),
        ]
        good_rows.append((3, corpus.prose(3, 200_000)))
        docs = corpus.table(
            spark, [*good_rows, *[(4, text) for text in corpus.EDGE_CASE_TEXTS[:3]]]
        )
        result = judge(
            corpus.with_conflicting_columns(docs, "kept", "n_words", "quality_score")
        )
        assert Counter(rows_of(result, "doc_id", "kept")) == {
            (None, True): 1,
            (2, True): 2,
            (3, True): 1,
            (4, False): 3,
        }
        corpus.assert_columns_preserved(result)

    def test_empty_table(self, spark, judge):
        assert judge(corpus.table(spark, [])).isEmpty()


def test_saved_scorer_classifies_unseen_texts(spark, folder):
    train_scorer(
        corpus.make_documents_df(spark, MIXED_QUALITY_TEXTS), max_training_texts=200
    ).save(spark, folder)
    unseen = [*map(corpus.prose, range(500, 540)), *map(corpus.junk, range(540, 580))]
    scored = classify_quality(
        corpus.make_documents_df(spark, unseen), QualityScorer.load(spark, folder)
    )
    assert collect_kept_flags(scored) == [True] * 40 + [False] * 40


# Some very short texts are labeled good, but the rules reject them by design.
@pytest.mark.parametrize(
    "query, least", [(queries.quality_verdicts, 0.93), (queries.quality_scores, 0.97)]
)
def test_accuracy_on_held_out_labels(spark, medium_dataset, query, least):
    labels = spark.read.parquet(f"{medium_dataset}/labels.parquet")
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert (
        query(spark, medium_dataset)
        .join(labels, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        > least
    )


def test_signals_match_sql(spark, small_dataset):
    signals = queries.quality_verdicts(spark, small_dataset).drop(
        "kept", "quality_probability"
    )
    assert_matches_sql(signals, small_dataset, plain_sql.QUALITY_SIGNALS)
