import hashlib
import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import anchors, queries, ragged
from casemart.llm.suffix_dedup import remove_repeated_strings
from casemart.llm.suffix_sort import rank_suffixes
from tests.comparison import assert_same_rows
from tests.llm import corpus


def brute_force_suffix_dedup(texts, width):
    """Yield the removed spans and kept bytes of each text. Texts must be in corpus order."""
    seen = set()
    for text in texts:
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            window = content[start : start + width]
            if window in seen:
                removed_mask[start : start + width] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield list(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def collect_dedup_results(result):
    rows = (
        result.orderBy(result.doc_id.asc_nulls_last())
        .select("removed", "kept_bytes")
        .collect()
    )
    return [
        ([tuple(span) for span in spans], bytes(kept_bytes))
        for spans, kept_bytes in rows
    ]


@settings(max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 31]), max_size=30
    ),
    st.sampled_from([7, 28]),
    st.randoms(use_true_random=False),
)
def test_suffix_ranks_match_naive_sort(parts, shallow_depth, rng):
    content = b"".join(parts)
    limit = rng.choice([0, 5, 28, 45, 10_000])
    starts = np.arange(len(content) + 1)
    lengths = np.minimum(len(content) - starts, limit + starts % 3)
    suffixes = [
        content[start : start + length] for start, length in zip(starts, lengths)
    ]
    sorted_suffixes = sorted(suffixes)
    ranks = rank_suffixes(
        np.frombuffer(content, np.uint8), starts, lengths, shallow_depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_every_window_is_in_one_fragment_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 50)
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 7, 8, 9, 300, 0, 3, 200, 8)
    ]
    content = b"".join(texts)
    offsets = ragged.lengths_to_offsets([len(text) for text in texts])
    windows = [
        (position, anchor)
        for block in anchors.split_into_fragments(
            np.frombuffer(content, np.uint8), offsets, 8, 3
        )
        for start, count, anchor in zip(*block)
        for position in range(start, start + count)
    ]
    expected = [
        position
        for start, end in zip(offsets, offsets[1:])
        for position in range(start, end - 7)
    ]
    assert [position for position, _ in windows] == expected
    window_anchors = sorted(
        (content[position : position + 8], anchor) for position, anchor in windows
    )
    assert all(
        len(set(group)) == 1
        for _, group in groupby(window_anchors, lambda pair: pair[0])
    )


def test_duplicates_shared_passages_overlaps_and_edge_case_texts(spark):
    passage = corpus.prose(1, 60)
    base = corpus.prose(2, 300)
    texts = [
        base,
        *corpus.EDGE_CASE_TEXTS,
        base,
        corpus.apply_random_edits(base, 1, 4),
        "é" * 400,
        "ab " * 90,
    ]
    texts += [
        f"{corpus.prose(seed)} {passage} {corpus.prose(-seed)}"
        for seed in range(10, 16)
    ]
    texts += [
        passage.encode()[:size].decode(errors="ignore") for size in (99, 100, 101, 102)
    ]
    result = remove_repeated_strings(corpus.make_documents_df(spark, texts))
    assert collect_dedup_results(result) == list(brute_force_suffix_dedup(texts, 100))


@pytest.mark.parametrize("width", [1, 12])
def test_splitting_skewed_anchors_preserves_results(spark, no_broadcast, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(60)]
    texts += ["the very same line of text"] * 40
    result = remove_repeated_strings(
        corpus.make_documents_df(spark, texts), width, fragments_per_sort=12
    )
    assert collect_dedup_results(result) == list(brute_force_suffix_dedup(texts, width))


def test_very_long_texts(spark):
    long_text = corpus.prose(3, 120_000)
    texts = [
        long_text + long_text[5000:9000],
        "z" * 1_200_000,
        long_text[400_000:700_000],
    ]
    result = remove_repeated_strings(corpus.make_documents_df(spark, texts))
    assert collect_dedup_results(result) == list(brute_force_suffix_dedup(texts, 100))


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus.table(
        spark, [(None, "abcdef"), (5, "abcdef"), (5, "abcdef"), (9, "xabcd")]
    )
    result = remove_repeated_strings(
        corpus.with_conflicting_columns(docs, "removed", "kept_bytes"), 4
    )
    assert collect_dedup_results(result) == [
        ([], b"abcdef"),
        ([], b"abcdef"),
        ([(1, 5)], b"x"),
        ([(0, 6)], b""),
    ]
    corpus.assert_columns_preserved(result)


def test_breaks_ties_between_texts_with_same_id(spark):
    result = remove_repeated_strings(
        corpus.table(spark, [(1, "abcdX"), (1, "abcdY")]), 4
    )
    assert sorted(
        len(kept_bytes) for _, kept_bytes in collect_dedup_results(result)
    ) == [1, 5]


def test_empty_table(spark):
    assert remove_repeated_strings(corpus.table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dataset):
    docs = corpus.read_sample_texts(spark, small_dataset)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, brute_force_suffix_dedup([text for _, text in docs], 100)
        )
        for size in [len(text.encode())]
    ]
    assert_same_rows(queries.repeated_string_report(spark, small_dataset), expected)
