import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemart.errors import OutputError
from casemart.llm import queries, token_records
from casemart.llm.library_tokenizer import LibraryTokenizer
from casemart.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_record,
    write_records,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \n\r\t\xa0 \u3000.,!'sré7東🙂<",
    "word",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_file, encode, texts):
    assert LibraryTokenizer(tokenizer_file)(pa.array(texts)).to_pylist() == list(
        map(encode, texts)
    )


def test_special_tokens_can_be_encoded_as_text(tokenizer_file):
    text = pa.array(["<|endoftext|>"])
    assert LibraryTokenizer(tokenizer_file)(text).to_pylist() == [[50256]]
    assert (
        50256
        not in LibraryTokenizer(tokenizer_file, specials_as_text=True)(text)[0].as_py()
    )


def test_tokenizer_with_normalizer_encodes_full_texts(tokenizer_folder):
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    text = "Two  Words, é.\nMore"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert LibraryTokenizer(path)(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize("doc_id, ids", [(7, [1, 65535]), (None, [65536, 0]), (-1, [])])
def test_record_round_trip_and_corruption_detection(doc_id, ids):
    record = serialize_record(doc_id, np.array(ids, np.int32))
    actual_doc_id, actual_ids = read_record(io.BytesIO(record), "test")
    assert (actual_doc_id, actual_ids.tolist()) == (doc_id, ids)
    for offset in range(len(record)):
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :]
        )
        for corrupted in (bit_flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted), "test")


def test_edge_case_rows_round_trip_in_order_and_shuffled(
    spark, folder, tokenizer_file, encode, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(0, 150_000),
        *map(corpus.prose, range(1, 30)),
    ]
    rows = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, "last")]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows[::-1]), "id", "hash", "file"
    )
    manifest = write_records(
        docs, folder, LibraryTokenizer(tokenizer_file), 9, shard_bytes=1000
    )
    assert manifest.count() > 8

    expected = [(doc_id, [*encode(text), 9]) for doc_id, text in rows]
    records = token_records.read_records(spark, folder).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in records] == expected
    assert [row.start for row in records] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]

    shuffled = [token_records.read_shuffled(spark, folder, seed) for seed in (1, 1, 2)]
    baseline_rows, same_seed_rows, other_seed_rows = map(rows_of, shuffled)
    assert baseline_rows == same_seed_rows != other_seed_rows
    assert_same_rows(baseline_rows, expected)


def test_read_ignores_orphaned_files_and_raises_on_corruption(
    spark, folder, tokenizer_file
):
    write_records(
        corpus.make_documents_df(spark, ["a b", "c"]),
        folder,
        LibraryTokenizer(tokenizer_file),
    )
    (file,) = Path(folder).glob("*.records")
    file.with_stem(file.stem + "0").write_bytes(file.read_bytes()[:20])
    assert token_records.read_records(spark, folder).count() == 2

    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged or cut short"):
        token_records.read_records(spark, folder).collect()


def test_writes_empty_table_and_rejects_existing_output(spark, folder, tokenizer_file):
    args = corpus.table(spark, []), folder, LibraryTokenizer(tokenizer_file)
    assert write_records(*args).isEmpty()
    assert token_records.read_records(spark, folder).isEmpty()
    with pytest.raises(OutputError):
        write_records(*args)


def test_query_matches_reference_tokenizer(spark, small_dataset, encode):
    expected, start = [], 0
    for doc_id, text in corpus.read_sample_texts(spark, small_dataset):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_record_report(spark, small_dataset), expected)
