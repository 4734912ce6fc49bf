from collections import Counter

import pytest

import corpus_pipeline
from casemart.llm.__main__ import main
from casemart.llm.documents import DOCUMENTS
from casemart.scratch import materialize
from tests.comparison import rows_of
from tests.llm import corpus

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path, tiktoken_encoding):
    clean = [corpus.prose(seed, 144) for seed in range(12)]
    passage = corpus.prose(50, 72)
    texts = [*clean[:10], f"{clean[10]}\n{passage}", f"{passage}\n{clean[11]}"]
    texts += [
        clean[0],
        corpus.apply_random_edits(clean[1], 0),
        corpus.junk(60),
        corpus.junk(61),
        "Tiny.",
        None,
    ]
    corpus.make_documents_df(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {row.doc_id: tiktoken_encoding.decode(row.token_ids) for row in rows}
    assert decoded == dict(enumerate([*texts[:11], clean[11]]))
    assert all(row.is_lossless for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    word_counts = [len(decoded[row.doc_id].split()) for row in rows]
    assert sum(word_counts) == pytest.approx(1.5 * (12 * 144 + 72), abs=108)


@pytest.mark.parametrize(
    "name, rows_by_id",
    [
        ("quality_rules", {None: 1, 1: 2, 2: 1}),
        ("jaccard_join", {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        ("substring_dedup", {None: 1, 1: 2, 2: 1, 3: 1, 4: 1}),
        ("source_mixing", {None: 2, 1: 4, 2: 1, 3: 2, 4: 2}),
        ("byte_level_bpe", {None: 1, 1: 2, 2: 1, 3: 1, 4: 1}),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, tokenizer_folder, name, rows_by_id
):
    rows = [(None, corpus.prose(0), None), *[(1, corpus.prose(1), None)] * 2]
    rows += [(2, corpus.prose(2, 100_000), "books"), (3, None, None), (4, "", None)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows), "kept", "removed", "copies", "token_ids"
    )
    result = materialize(STAGES[name](spark, docs, "unused"))
    assert dict(rows_of(result.groupBy("doc_id").count())) == rows_by_id

    empty_result = STAGES[name](spark, corpus.table(spark, []), "unused")
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    if name != "byte_level_bpe":
        assert result.dtypes == list(DOCUMENTS.types.items())


def test_substring_dedup_keeps_only_first_occurrence_of_inline_passage(spark):
    passage = corpus.prose(9, 60).replace("\n", " ")
    texts = [
        corpus.insert_passage(corpus.prose(seed), passage, 7 + seed)
        for seed in range(3)
    ]
    docs = corpus.make_documents_df(spark, [*texts, corpus.prose(3)])
    first, *deduplicated, clean = sorted(
        STAGES["substring_dedup"](spark, docs, "unused").collect()
    )
    assert (first.text, clean.text) == (texts[0], corpus.prose(3))
    for row in deduplicated:
        assert row.text.split() == corpus.prose(row.doc_id).split()
        assert row.n_chars == len(row.text)


def test_job_runs_from_cli(spark, tmp_path, folder):
    corpus.make_documents_df(spark, ["a\nb", "b"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["without_repeated_lines", str(tmp_path), folder])
    assert sorted(rows_of(spark.read.parquet(folder), "doc_id", "text")) == [
        (0, "a\nb"),
        (1, ""),
    ]
