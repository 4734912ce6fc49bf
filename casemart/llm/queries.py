"""Jobs that run the corpus operators on a dataset's tables with production settings.

See :mod:`casemart.llm.plain_sql` for reference implementations of the jobs expressible in SQL.
"""

import hashlib
import os
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.errors import ConfigurationError
from casemart.llm import bpe, ragged, tasks
from casemart.llm.documents import DOCUMENTS, text_bytes, valid_text
from casemart.llm.jaccard_join import find_similarity_components
from casemart.llm.library_tokenizer import LibraryTokenizer
from casemart.llm.line_dedup import remove_repeated_units
from casemart.llm.mixing import assign_round_robin_weights, mix_sources
from casemart.llm.quality_classifier import classify_quality
from casemart.llm.quality_rules import judge_quality
from casemart.llm.shingles import Similarity
from casemart.llm.suffix_dedup import remove_repeated_strings
from casemart.llm.token_records import read_records, write_records
from casemart.llm.top_k import quantize, top_inner_products
from casemart.schemas import Table
from casemart.scratch import new_folder
from casemart.sources.tables import Source, read_table

EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
SOURCE_WEIGHTS = (3, 1, 2)
PASSAGE_WORDS = 50
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, filename)


def nearest_embeddings(
    spark: SparkSession, source: Source, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find each query vector's top ``k`` neighbours by quantised inner product.

    Queries are the vectors whose id is a multiple of ``query_every``. Self-matches are excluded.
    """
    embeddings = read_table(spark, source, EMBEDDINGS)
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding")))
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def repeated_string_report(
    spark: SparkSession, source: Source, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the remainder."""
    deduped = remove_repeated_strings(read_table(spark, source, DOCUMENTS), min_bytes)
    n_bytes = F.length(text_bytes()).cast("bigint")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    scored = classify_quality(read_table(spark, source, DOCUMENTS))
    return scored.select("doc_id", "quality_score", "kept")


def token_record_report(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token records, then read back each record's offset, length and CRC."""
    folder = folder or new_folder(spark, "token-records")
    tokenizer = LibraryTokenizer(tokenizer_path(TOKENIZER_FILE, tokenizers))
    write_records(read_table(spark, source, DOCUMENTS), folder, tokenizer, end_id=0)
    return read_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def without_repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate lines and passages, keeping the first, and return the text and removed spans."""
    docs = read_table(spark, source, DOCUMENTS)
    deduped = remove_repeated_units(docs, unit="line", passage_words=PASSAGE_WORDS)
    zero = F.lit(0).cast("bigint")
    n_removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        "text",
        F.size("removed").cast("bigint").alias("n_removed_spans"),
        n_removed_bytes.alias("n_removed_bytes"),
        "removed",
    )


def bpe_round_trip(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    ranks_file = tokenizer_path(RANKS_FILE, tokenizers)
    # Spark runs chained UDFs in the same Python worker, so token ids never pass through the JVM.
    digests = tasks.map_values(
        partial(_round_trip_digests, ranks_file),
        bpe.encode(valid_text(), ranks_file),
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    docs = read_table(spark, source, DOCUMENTS)
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def near_duplicate_components(
    spark: SparkSession,
    source: Source,
    similarity: Similarity = Similarity(words=4, percent=85),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates."""
    components = find_similarity_components(
        read_table(spark, source, DOCUMENTS), similarity
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's basic signals and whether it passes the weighted rule vote."""
    return judge_quality(read_table(spark, source, DOCUMENTS), keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, source, DOCUMENTS)
    mixed = mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        total_share=1.5,
        max_epochs=2,
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def _round_trip_digests(ranks_file: str, encoded: pa.StructArray) -> pa.StructArray:
    vocabulary = bpe.vocabulary(ranks_file)
    ids = encoded.field("token_ids")
    id_strings = bpe.concat_lookups(_numerals(len(vocabulary)), ids)
    serialized_ids = ragged.iter_rows(*ragged.flat_bytes(id_strings))
    decoded = ragged.iter_rows(*ragged.flat_bytes(vocabulary.decode(ids)))
    fields = {
        "n_tokens": encoded.field("n_tokens"),
        "ids_sha256": [hashlib.sha256(row[1:]).hexdigest() for row in serialized_ids],
        "decoded_sha256": [hashlib.sha256(content).hexdigest() for content in decoded],
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@cache
def _numerals(count: int) -> pa.Array:
    return pa.array([f" {token_id}" for token_id in range(count)], pa.large_string())
