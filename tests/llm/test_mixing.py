import pytest
from pyspark.sql import functions as F

from casemart.llm import mixing, queries
from casemart.llm.mixing import assign_round_robin_weights, mix_sources, repeat_copies
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from sources a, b and c, with 1,000, 6,000 and 3,000 words per source."""
    sources = ["a"] * 100 + ["b"] * 600 + ["c"] * 300
    rows = [(n, "word " * (5 + n % 2 * 10), source) for n, source in enumerate(sources)]
    return corpus.table(spark, rows)


def test_targets_are_capped_and_filled_with_full_epochs_first(
    spark, docs, no_broadcast
):
    by_source = mix_sources(docs, weights(spark, a=3, b=1, c=2)).groupBy(
        "source", "target"
    )
    sampled_size = F.sum(F.col("size") * F.col("copies"))
    a, b, c = sorted(
        rows_of(by_source.agg(F.min("copies"), F.max("copies"), sampled_size))
    )
    assert (a, c) == (("a", 2000, 2, 2, 2000), ("c", 6000, 2, 2, 6000))
    assert b == ("b", 7000, 1, 2, pytest.approx(7000, abs=7.5))


def test_bucketed_sampling_matches_full_sort_prefix(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "KEY_RESOLUTION", 2)
    mixed = mix_sources(docs, weights(spark, b=1), total_share=0.25, quality=F.lit(1))
    assert mixed.where("source <> 'b' AND copies > 0").isEmpty()
    cumulative_size = 0
    for row in (
        mixed.where("source = 'b'").orderBy(mixing._sampling_key(F.lit(1), 0)).collect()
    ):
        assert row.copies == (cumulative_size + row.size / 2 <= 2500)
        cumulative_size += row.size


def test_sampling_probability_is_proportional_to_quality(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = 1 + 3 * (F.col("doc_id") % 2)
    mixed = mix_sources(df, weights(spark, a=1), total_share=0.05, quality=quality)
    copies_by_quality = dict(rows_of(mixed.groupBy(quality).sum("copies")))
    assert copies_by_quality[1] + copies_by_quality[4] == 2000
    assert copies_by_quality[4] / copies_by_quality[1] == pytest.approx(4, rel=0.15)


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_mix(df, seed):
        mixed = mix_sources(
            df, weights(spark, a=1, b=1, c=1), total_share=0.5, seed=seed
        )
        return sorted(rows_of(repeat_copies(mixed), "doc_id", "epoch"))

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(7), 1)
        != collect_mix(docs, 2)
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["b", None, "🙂", "B", "Ａ", "", "b"]
    result = assign_round_robin_weights(
        corpus.table(spark, [(1, "x", name) for name in sources]), (3, 1, 2)
    )
    assert dict(rows_of(result)) == {"": 3, "B": 1, "b": 2, "Ａ": 3, "🙂": 1, None: 2}


def test_edge_case_rows(spark):
    rows = [
        (1, None, "hollow"),
        (2, " ", "hollow"),
        (None, "a b", None),
        (3, "c d", None),
    ]
    rows += [(3, "c d", None), (4, "word " * 300_000, "long")]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows), "size", "target", "copies", "weight"
    )
    quality = F.when(F.col("doc_id") == 3, float("nan")).when(F.col("doc_id") == 4, -1)
    mixed = mix_sources(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), quality=quality
    )
    assert_same_rows(
        mixed.select("doc_id", "size", "source_size", "target", "copies"),
        [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0), (4, 300_000, 300_000, 449_997.0, 1)]
        + [(doc_id, 2, 6, 12.0, 2) for doc_id in (None, 3, 3)],
    )
    corpus.assert_columns_preserved(mixed)


def test_empty_table(spark):
    assert queries.source_mix(spark, corpus.table(spark, [])).isEmpty()


def test_query_meets_targets_without_python_udfs(spark, small_dataset):
    mixed = queries.source_mix(spark, small_dataset)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    by_source = mixed.groupBy("source", "source_size", "target")
    stats = rows_of(
        by_source.agg(F.sum("size"), F.sum("taken"), F.max("size"), F.max("copies"))
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_doc_size,
        max_copies,
    ) in stats:
        assert (
            source_size == total_size and target <= 2 * total_size and max_copies <= 2
        )
        assert abs(sampled_size - target) <= max_doc_size / 2
    assert sum(row[2] for row in stats) == pytest.approx(
        1.5 * sum(row[1] for row in stats)
    )
