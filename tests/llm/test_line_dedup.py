import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casemart.llm import anchors, queries
from casemart.llm.line_dedup import remove_repeated_units
from casemart.llm.text_units import normalize_unit, passage_units, window_words
from tests.comparison import assert_same_rows
from tests.llm import corpus


def brute_force_line_dedup(texts):
    seen = set()
    for text in texts:
        *terminated_lines, last_line = (text or "").split("\n")
        kept_lines = []
        for line in [*(line + "\n" for line in terminated_lines), last_line]:
            if not normalize_unit(line) or normalize_unit(line) not in seen:
                kept_lines.append(line)
            seen.add(normalize_unit(line))
        yield text and "".join(kept_lines)


def find_repeated_runs(contents, ngram_size, trim=0):
    """Yield each text's byte offsets in previously seen n-grams, less ``trim`` words at each end."""
    seen = set()
    for content in contents:
        words = list(re.finditer(rb"\S+ ?", content))
        normalized = [normalize_unit(word[0].decode()) for word in words]
        offsets = set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(normalized[start : start + ngram_size])
            if ngram in seen:
                last_word = words[start + ngram_size - 1 - trim]
                offsets.update(range(words[start + trim].start(), last_word.end()))
            seen.add(ngram)
        yield offsets


def find_repeated_lines(contents):
    """Yield each text's byte offsets in previously seen lines."""
    seen = set()
    for content in contents:
        offsets = set()
        for line in re.finditer(rb"[^\n]*\n?", content):
            normalized = normalize_unit(line[0].decode())
            if normalized and normalized in seen:
                offsets.update(range(*line.span()))
            seen.add(normalized)
        yield offsets


def assert_duplicate_passages_removed(texts, result, passage_words):
    """Assert that duplicate lines and passage interiors are removed and first occurrences kept."""
    contents = [(text or "").encode() for text in texts]
    window_size = window_words(passage_words)
    interiors = find_repeated_runs(
        contents, passage_words, trim=passage_words - window_size
    )
    bounds = zip(
        find_repeated_lines(contents),
        interiors,
        find_repeated_runs(contents, window_size),
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    for row, content, (lines, interior, windows) in zip(
        rows, contents, bounds, strict=True
    ):
        removed_offsets = {
            offset for span in row.removed for offset in range(span.start, span.end)
        }
        assert lines | interior <= removed_offsets <= lines | windows
        assert len(removed_offsets) == sum(
            span.end - span.start for span in row.removed
        )
        kept_bytes = bytes(
            byte for offset, byte in enumerate(content) if offset not in removed_offsets
        )
        assert (row.text or "").encode() == kept_bytes


def collect_texts(result):
    return [row.text for row in result.orderBy(F.asc_nulls_last("doc_id")).collect()]


def test_removed_spans_report_original_offsets(spark):
    docs = corpus.make_documents_df(
        spark, ["é\nHome  Page\n", "ｈｏｍｅ page\r\nnew\n\nÉ\nnew"]
    )
    second_doc = remove_repeated_units(docs).where("doc_id = 1").first()
    assert second_doc.text == "new\n\n"
    assert list(map(tuple, second_doc.removed)) == [
        (0, 19, 0, 3),
        (24, 27, 0, 0),
        (27, 30, 1, 19),
    ]


def test_edge_case_texts_long_texts_and_shared_boilerplate(spark, no_broadcast):
    texts = [*corpus.EDGE_CASE_TEXTS * 2, corpus.prose(0, 200_000), "again\n" * 50_000]
    texts += [f"Accept cookies\n{corpus.prose(seed % 150)}" for seed in range(200)]
    result = remove_repeated_units(corpus.make_documents_df(spark, texts))
    assert collect_texts(result) == list(brute_force_line_dedup(texts))


def test_paragraph_dedup_respects_min_chars(spark):
    docs = corpus.make_documents_df(
        spark, ["one\ntwo\n\nok", "one\nthree\n \nOne two\n\n\nok"]
    )
    result = remove_repeated_units(docs, "paragraph", min_chars=3)
    assert collect_texts(result) == ["one\ntwo\n\nok", "one\nthree\n \nok"]


def test_rank_takes_precedence_over_corpus_order(spark):
    rank = F.when(F.col("doc_id") > 0, F.lit([0, 5, 2, 2])[F.col("doc_id")])
    result = remove_repeated_units(
        corpus.make_documents_df(spark, ["same"] * 4), rank=rank
    )
    assert collect_texts(result) == ["", "", "same", ""]


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus.table(
        spark, [(None, "a\nc"), (1, "a\na"), (1, "a\na"), (2, "b\na"), (2, "b\na")]
    )
    result = remove_repeated_units(
        corpus.with_conflicting_columns(docs, "removed", "digest", "place")
    )
    assert collect_texts(result) == ["a\n", "a\n", "b\n", "b\n", "c"]
    corpus.assert_columns_preserved(result)


def test_empty_table_and_invalid_arguments(spark):
    assert remove_repeated_units(corpus.table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="line, paragraph"):
        remove_repeated_units(corpus.table(spark, []), "word")
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_units(corpus.table(spark, []), passage_words=0)


def test_removes_duplicate_passage_at_any_offset(spark, no_broadcast):
    passage = corpus.prose(99, 50).replace("\n", " ")
    variants = [passage, passage.upper(), passage.replace(" ", " \t ")]
    texts = [
        corpus.insert_passage(corpus.prose(seed), variants[seed % 3], seed)
        for seed in range(60)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(100, 20_000),
        "again " * 500,
        corpus.prose(101),
    ]
    result = remove_repeated_units(
        corpus.make_documents_df(spark, texts), passage_words=50
    ).cache()
    assert_duplicate_passages_removed(texts, result, 50)

    spans = result.select("doc_id", F.inline("removed")).collect()
    assert sorted(span.doc_id for span in spans) == [*range(1, 60), 68]
    assert all(
        (span.kept_doc_id, span.kept_start) < (span.doc_id, span.start)
        for span in spans
    )


def test_removes_entire_passage_and_preserves_surrounding_words(spark, no_broadcast):
    def make_words(prefix, count):
        return "".join(f"{prefix}é{i} " for i in range(count))

    passages = [make_words(f"shared{length}", length) for length in (50, 51, 64, 200)]
    texts = [
        make_words(f"lead{n}", 3 * n) + passage for n, passage in enumerate(passages)
    ]
    expected_texts, expected_sources = list(texts), []
    for n in range(40):
        before = make_words(f"before{n}", n % 20)
        after = make_words(f"after{n}", n // 2)
        texts.append(before + passages[n % 4].upper() + after)
        expected_texts.append(before + after)
        expected_sources.append([(n % 4, texts[n % 4].encode().index(b"shared"))])

    docs = corpus.make_documents_df(spark, texts)
    rows = (
        remove_repeated_units(docs.union(docs), passage_words=50)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2]
    assert [row.text for row in rows[::2]] == expected_texts
    assert [
        [span[2:] for span in row.removed] for row in rows[8::2]
    ] == expected_sources


def test_windows_are_independent_of_block_size_and_batching(monkeypatch):
    contents = [b"", corpus.prose(0, 900).encode(), b"\xff\xfe " * 60, b" ", b"a b"]
    unbatched = [passage_units(pa.array([content]), 50) for content in contents]
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 64)
    batched = passage_units(pa.array(contents), 50)
    for field in ("starts", "ends", "digests"):
        expected = [value for units in unbatched for value in getattr(units, field)]
        assert list(getattr(batched, field)) == expected
    assert 900 / 16 < len(unbatched[1].digests) < 900 / 6


def test_line_dedup_matches_brute_force_on_sample_data(spark, small_dataset):
    docs = corpus.read_sample_texts(spark, small_dataset)
    result = remove_repeated_units(corpus.table(spark, docs))
    assert collect_texts(result) == list(
        brute_force_line_dedup(text for _, text in docs)
    )


def test_query_removes_duplicate_lines_and_passages(spark, small_dataset):
    docs = dict(corpus.read_sample_texts(spark, small_dataset))
    result = queries.without_repeated_lines(spark, small_dataset).cache()
    assert_duplicate_passages_removed(docs.values(), result, queries.PASSAGE_WORDS)
    for row in result.collect():
        assert row.n_removed_bytes == len(docs[row.doc_id].encode()) - len(
            row.text.encode()
        )
