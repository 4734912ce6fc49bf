"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.documents import DOCUMENTS
from casemart.sources.tables import read_table

FUNCTION_WORDS = "the of and a to in is it".split()
SYLLABLES = "ba ko mi tu len dra sol vé ña ith orn".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\x00",
    "naïve 東京 🙂 end",
    "A\r\nb\n\n",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, three sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS) if position % 3 == 1 else synthetic_word
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        parts.append((word.capitalize() if position % 12 == 0 else word) + separator)
    return "".join(parts).rstrip(". \n") + "."


def junk(seed: int) -> str:
    """Generate low-quality text with one of four defects, chosen by the seed."""
    words = prose(seed).split()
    return [
        " | ".join(words),
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words[:15] * 8),
        " ".join([words[0]] * 120),
    ][seed % 4]


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng = random.Random(seed)
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def insert_passage(text: str, passage: str, position: int) -> str:
    """Insert ``passage`` after the first ``position`` spaces in ``text``."""
    parts = text.split(" ")
    return " ".join([*parts[:position], passage, *parts[position:]])


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame of up to three partitions from ``(id, text[, source])`` rows."""
    document_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(document_rows, DOCUMENTS.ddl).coalesce(3)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def read_sample_texts(spark: SparkSession, dataset_dir: str) -> list[tuple[int, str]]:
    """Return a dataset's ``(doc_id, text)`` pairs, sorted by id."""
    docs = read_table(spark, dataset_dir, DOCUMENTS).select("doc_id", "text")
    return sorted(map(tuple, docs.collect()))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and the names that operators use internally."""
    internal_columns = [
        "document",
        "key",
        "count",
        "content",
        "start",
        "label",
        "origin",
        "a.b",
    ]
    temp_columns = [
        "_document_0",
        "_signals_0",
        "_origin_0",
        "_PLAN_0",
        "_encoded_0",
        "_copy_0",
    ]
    return df.withColumns(
        dict.fromkeys([*names, *internal_columns, *temp_columns], F.lit("mine"))
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that columns added by :func:`with_conflicting_columns` are unchanged."""
    passthrough_df = result.select(
        "document", "count", "origin", "`a.b`", "_document_0", "_PLAN_0"
    )
    assert {value for row in passthrough_df.collect() for value in row} == {"mine"}
