"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last return the ``documents`` schema; other columns are dropped. Null or empty text is filtered
out by the first stage, and treated as having no words, lines or tokens by the others. Nulls in
other columns pass through, ties and duplicate rows are handled as documented by each operator, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import bpe
from casemart.llm.documents import DOCUMENTS, WORD_PATTERN
from casemart.llm.jaccard_join import drop_near_duplicates
from casemart.llm.line_dedup import remove_repeated_units
from casemart.llm.mixing import assign_round_robin_weights, mix_sources, repeat_copies
from casemart.llm.quality_rules import judge_quality
from casemart.llm.queries import (
    PASSAGE_WORDS,
    RANKS_FILE,
    SOURCE_WEIGHTS,
    tokenizer_path,
)
from casemart.llm.shingles import Similarity
from casemart.scratch import materialize, temporary_scope
from casemart.session import build_session
from casemart.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules."""
    return judge_quality(docs).where("kept").select(DOCUMENTS.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row per near-duplicate group (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENTS.columns), Similarity(words=5, percent=80)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later duplicates of lines and passages, and drop documents left with no words."""
    has_removals = F.size("removed") > 0
    return (
        remove_repeated_units(docs, unit="line", passage_words=PASSAGE_WORDS)
        .where(~has_removals | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(has_removals, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(DOCUMENTS.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning one row per sampled copy."""
    mixed_df = mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        total_share=1.5,
        max_epochs=2,
    )
    return repeat_copies(mixed_df).select(DOCUMENTS.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids and flag whether the round trip is lossless."""
    output_cols = ("token_ids", "is_lossless")
    encoded_df = bpe.encode_documents(docs, tokenizer_path(RANKS_FILE), output_cols)
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", *output_cols)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_lines),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materialising each output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    *preprocessing_stages, (_, last_stage) = STAGES
    with temporary_scope() as persist_result:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)
