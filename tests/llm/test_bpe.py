import hashlib
import random
import sys
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.llm import bpe, queries
from casemart.llm.piece_cache import PieceCache
from casemart.llm.pretokenizer import piece_starts
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus
from tests.llm.conftest import SPLIT_PATTERN


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srelé7! \n", repeat=length)
    ]
    pieces = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    start_offsets = np.flatnonzero(piece_starts(pa.array(texts)))
    assert start_offsets.tolist() == [0, *accumulate(map(len, pieces[:-1]))]


def test_character_classes_match_tiktoken(ranks_file, tiktoken_encoding):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode + 1, 97),
    ]
    # The token ids depend on whether the character is whitespace, a symbol or alphanumeric.
    texts = [f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points]
    encoded = bpe.vocabulary(ranks_file).encode(pa.array(texts)).to_pylist()
    assert encoded == list(map(tiktoken_encoding.encode_ordinary, texts))


@settings(max_examples=200)
@given(st.lists(st.text() | st.text("ae 0=.\n", max_size=200), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(
    ranks_file, tiktoken_encoding, texts
):
    vocabulary = bpe.vocabulary(ranks_file)
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_piece_in_vocabulary_encodes_as_one_token_without_merge_path():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert vocabulary.encode(pa.array(["abc", "abca"])).to_pylist() == [
        [300],
        [97, 98, 99, 97],
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[299]]))


@pytest.mark.parametrize("capacity, merges", [(1000, 3), (1, 4)])
def test_cache_tokenizes_each_piece_once_within_capacity(capacity, merges):
    tokenized_pieces = []

    def tokenize(pieces):
        tokenized_pieces.extend(pieces.to_pylist())
        return pa.array(map(list, pieces.to_pylist()), pa.list_(pa.int32()))

    cache = PieceCache(tokenize, capacity)
    for text in ("abab", "bcb"):
        ids = cache.encode(pa.array([text]), np.ones(len(text), bool))
        assert ids.to_pylist() == [list(text.encode())]
    assert len(tokenized_pieces) == merges


def test_edge_case_rows_round_trip_with_offsets(spark, ranks_file, tiktoken_encoding):
    long_word = "".join(random.Random(0).choices("etaoin", k=30_000))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(0, 100_000),
        long_word,
        "<|endoftext|>",
        "x",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [(None, text) for text in texts]), "token_ids"
    )
    encoded = bpe.encode_documents(docs, ranks_file)
    rows = encoded.withColumn(
        "decoded", bpe.decode(F.col("token_ids"), ranks_file)
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        ids = tiktoken_encoding.encode_ordinary(text or "")
        lengths = map(len, tiktoken_encoding.decode_tokens_bytes(ids))
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.token_offsets == [0, *accumulate(lengths)][:-1]
        assert row.decoded == (text or "").encode()
    corpus.assert_columns_preserved(encoded)


def test_invalid_utf8_bytes_are_replaced(spark, ranks_file):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    decoded = bpe.decode(F.col("token_ids"), ranks_file).cast("string")
    assert (
        bpe.encode_documents(docs, ranks_file).select(decoded).first()[0] == "a\ufffdb"
    )


def test_empty_table(spark, ranks_file):
    assert bpe.encode_documents(corpus.table(spark, []), ranks_file).collect() == []


def test_round_trip_query_matches_tiktoken(spark, small_dataset, tiktoken_encoding):
    sample_docs = spark.read.parquet(f"{small_dataset}/documents.parquet")
    docs = sample_docs.unionByName(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_TEXTS)
    )
    expected = []
    for doc_id, text in rows_of(docs, "doc_id", "text"):
        ids = tiktoken_encoding.encode_ordinary(text or "")
        hash_inputs = (" ".join(map(str, ids)), text or "")
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, docs), expected)
