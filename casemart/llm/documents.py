"""Shared conventions and helpers for operators on document tables.

A document table has an integer ``doc_id`` column, a ``text`` column and optional extra columns.

- Null text is treated as an empty string. Texts are always processed in full.
- The document key is derived from both id and text. Rows with the same id and text are duplicates
  of one document, and each receives that document's result.
- Corpus order is by id, nulls last, with a hash of the text as the tiebreaker.
- Columns added by an operator overwrite input columns of the same name. All other input columns
  pass through unchanged, regardless of their names.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<id: bigint, hash: bigint>"
# Sentinel for a null id in a document key.
MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Return a compact, non-null key that identifies a document and sorts in corpus order."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(doc_id, _text_or_empty()).alias("hash"),
    )


def text_bytes() -> Column:
    return _text_or_empty().cast("binary")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_text_or_empty())


def word_count() -> Column:
    return F.regexp_count(_text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, name: str, default: Column
) -> DataFrame:
    """Left join column ``name`` from ``results``, which must have at most one row per ``document``.

    Documents with the same text but different ids have different keys, so they do not skew the
    join. Skew from a heavily duplicated row is handled by Spark's adaptive skew join.
    """
    join_key = unique_column_name(docs, "document")
    lookup = results.select(F.col("document").alias(join_key), name)
    joined = (
        docs.withColumn(join_key, document_key())
        .drop(name)
        .join(lookup, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn(name, F.coalesce(name, default))


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` (sorted, disjoint ``start``/``end`` offsets) from binary ``content``."""

    def slice_between_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    # Bind the content to a lambda argument so it is evaluated once rather than once per span.
    # array_join only accepts strings; casting to string and back preserves the bytes.
    parts = F.transform(F.array(content), slice_between_spans)[0]
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def find_singleton_items(df: DataFrame, item_col: str, owner_col: str) -> DataFrame:
    """Return the items that occur in exactly one row, along with that row's ``owner_col``.

    Uses a single aggregation and no join, so a hot key shuffles only one row per task.
    """
    counts = df.groupBy(item_col).agg(
        F.min(owner_col).alias(owner_col), F.count("*").alias("rows")
    )
    return counts.where(F.col("rows") == 1).drop("rows")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
