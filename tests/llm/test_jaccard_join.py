import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import plain_sql, queries
from casemart.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from casemart.llm.shingles import Similarity, Tile
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.llm import corpus


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def links_of(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            yield left_id, right_id, len(left & right), len(left | right)


def find_connected_components(texts, similarity):
    labels = list(range(len(texts)))
    for left, right, _, _ in links_of(texts, similarity):
        low, high = sorted([labels[left], labels[right]])
        labels = [low if label == high else label for label in labels]
    sizes = [len(get_shingles(text, similarity.words)) for text in texts]
    return list(zip(range(len(texts)), sizes, labels, map(labels.count, labels)))


def make_varied_texts():
    """Build near-duplicates, an overlap chain, shared boilerplate, unrelated texts and edge cases."""
    base = corpus.prose(0, 150)
    words = corpus.prose(1, 400).split()
    texts = [corpus.apply_random_edits(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [
        " ".join(words[start : start + 100 + start // 4]) for start in range(0, 200, 6)
    ]
    texts += [
        f"{corpus.prose(2, 80)} {corpus.prose(seed, seed % 30)}"
        for seed in range(3, 50)
    ]
    texts += [
        base.upper(),
        base,
        base,
        *corpus.EDGE_CASE_TEXTS * 2,
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("chunk_shingles", [1 << 18, 1000])
def test_components_match_brute_force(spark, no_broadcast, chunk_shingles):
    texts = make_varied_texts()
    similarity = Similarity(4, 85)
    result = find_similarity_components(
        corpus.make_documents_df(spark, texts), similarity, chunk_shingles
    )
    assert_same_rows(
        result.drop("is_first", "document"),
        find_connected_components(texts, similarity),
    )


@pytest.mark.parametrize("similarity", [Similarity(5, 80), Similarity(1, 40)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, similarity):
    texts = make_varied_texts()
    pairs, members = find_similar_pairs(
        corpus.make_documents_df(spark, texts), similarity, chunk_shingles=3000
    )
    set_id_by_doc = dict(rows_of(members))
    expected = {
        (
            *sorted([set_id_by_doc[left], set_id_by_doc[right]]),
            intersection_size,
            union_size,
        )
        for left, right, intersection_size, union_size in links_of(texts, similarity)
        if intersection_size < union_size
    }
    assert_same_rows(
        [(*sorted(pair[:2]), *pair[2:]) for pair in rows_of(pairs)], expected
    )


@settings(max_examples=200)
@given(
    st.integers(1, 60), st.integers(0, 15), st.integers(0, 15), st.integers(0, 10**6)
)
def test_samples_of_similar_sets_satisfy_overlap_bound(
    common, only_left, only_right, salt
):
    def make_words(prefix, count):
        return [f"{prefix}{salt}x{i}" for i in range(count)]

    similarity = Similarity(1, 100 * common // (common + only_left + only_right))
    sides = [
        make_words("c", common) + unique
        for unique in (make_words("l", only_left), make_words("r", only_right))
    ]
    left, right = similarity.profiles(pa.array(map(" ".join, sides))).to_pylist()
    assert len(set(left["sample"]) - set(right["sample"])) <= left["spare"]
    assert len(set(right["sample"]) - set(left["sample"])) <= right["spare"]


def test_signatures_prune_dissimilar_pairs_before_intersection(monkeypatch):
    texts = [
        *map(corpus.prose, range(50)),
        corpus.apply_random_edits(corpus.prose(7), 0),
    ]
    ids = list(range(len(texts)))
    zeros = [0] * len(texts)
    columns = dict.fromkeys(["chunk", "low_chunk", "high_chunk"], zeros)
    columns |= {"set_id": ids, "label": ids, "is_guest": [False] * len(texts)}
    columns["shingles"] = Similarity().shingle_sets(pa.array(texts))
    intersected_pairs = []
    monkeypatch.setattr(
        Tile, "_common", lambda _, *pair: intersected_pairs.append(pair) or 0
    )
    Tile(pa.record_batch(columns), Similarity()).links()
    assert intersected_pairs == [(7, 50)]


def test_similarity_threshold_is_inclusive(spark):
    sizes = {"a": (17, 20), "b": (16, 19)}
    texts = [
        " ".join(f"{k}{n}" for n in range(size)) for k in sizes for size in sizes[k]
    ]
    result = find_similarity_components(
        corpus.make_documents_df(spark, texts), Similarity(1, 85)
    )
    assert_same_rows(
        result.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    long_text, first, second, third = corpus.prose(0, 200_000), *map(
        corpus.prose, (1, 2, 3)
    )
    expected = [
        (1, long_text),
        (3, first),
        (3, second),
        (None, third),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicates = [
        (2, corpus.apply_random_edits(long_text, 0, 500)),
        (3, first),
        (None, first),
        (4, second + " more"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, duplicates + expected), "is_first", "size", "digest"
    )
    result = drop_near_duplicates(docs).cache()
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert result.columns == docs.columns
    corpus.assert_columns_preserved(result)


def test_empty_table(spark):
    assert find_similarity_components(corpus.table(spark, [])).isEmpty()


def test_query_matches_sql(spark, small_dataset):
    result = queries.near_duplicate_components(spark, small_dataset)
    assert_matches_sql(result, small_dataset, plain_sql.NEAR_DUPLICATE_COMPONENTS)
