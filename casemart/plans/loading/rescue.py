"""Reprocess rows that cleaning rejects only because of a non-standard date format."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import parse_date
from casemart.operators.cleaning import (
    get_valid_reports,
    rejection_reason,
    with_parsed_date,
)
from casemart.operators.columns import with_column_once
from casemart.operators.dimensions import DATES, LOCATIONS, with_surrogate_key
from casemart.plans.loading.batches import mark_rows_applied, filter_unapplied_rows
from casemart.plans.loading.loader import load_reports
from casemart.schemas import CASE_FEED, COUNT_COLUMNS
from casemart.scratch import materialize, new_folder
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source, replacing
from casemart.sources.warehouse import Target, begin_transaction, copy_warehouse

# Fallback formats in priority order. Each maps to the regex pattern and replacement that
# normalise it to a standard date format.
FALLBACK_DATE_FORMATS = {
    "padded": (r"\A", ""),
    "short_year": (r"\A(\d+/\d+/)(\d\d)\z", "$120$2"),
    "iso_time": (r"\A([\d-]+)T", "$1 "),
    "day_first": (r"\A(\d+)/(\d+)/", "$2/$1/"),
}

log = logging.getLogger(__name__)


def rescue_rows(
    spark: SparkSession,
    feed: Source,
    warehouse: Target,
    quarantine: str | None = None,
    feed_name: str = CASE_FEED.name,
) -> DataFrame:
    """Idempotently load rows whose dates match one of the :data:`FALLBACK_DATE_FORMATS`.

    Returns every row that fails standard date parsing. Recovered rows include their fact columns
    and have the matched format as ``outcome``. The rest have the rejection reason as ``outcome``
    and are written to ``quarantine``.
    """
    raw = read_feed(spark, feed, "row_id")
    unparsed = with_parsed_date(raw).where(F.isnull("full_date"))
    classified = materialize(
        with_column_once(unparsed, "reading", _parse_fallback_date())
        .withColumn("outcome", F.coalesce("reading.form", rejection_reason()))
        .withColumn("full_date", F.col("reading.day"))
    )
    unrecoverable = classified.where(F.isnull("full_date"))
    quarantined = unrecoverable.drop("reading", "full_date").withColumnRenamed(
        "outcome", "reason"
    )
    quarantine = quarantine or new_folder(spark, "quarantine")
    with replacing(quarantined, quarantine, "quarantine") as writer:
        writer.parquet(quarantine)

    corrected = classified.withColumn("observation_date", F.col("full_date")).drop(
        "full_date", "reading"
    )
    reports = get_valid_reports(corrected)
    txn = begin_transaction(spark, warehouse)
    ledger_name = f"{feed_name}:rescued"
    pending = filter_unapplied_rows(txn, reports, ledger_name)
    load_reports(txn, pending)
    mark_rows_applied(txn, pending, ledger_name)
    txn.commit()

    outcome_counts = dict(sorted(classified.groupBy("outcome").count().collect()))
    log.info(
        "%d valid rows; the others: %s.",
        raw.count() - sum(outcome_counts.values()),
        outcome_counts,
    )

    for dimension in (LOCATIONS, DATES):
        reports = with_surrogate_key(reports, dimension, txn.read(dimension.table))
    facts = reports.select(
        "row_id", "outcome", "full_date", "location_id", "date_id", *COUNT_COLUMNS
    )
    return facts.unionByName(
        unrecoverable.select("row_id", "outcome"), allowMissingColumns=True
    )


def reload_rejected_rows(
    spark: SparkSession,
    dataset: str,
    copy: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Reprocess rejected rows from a dataset's feed into a copy of its warehouse."""
    return rescue_rows(spark, dataset, copy_warehouse(spark, dataset, copy), quarantine)


def _parse_fallback_date() -> Column:
    """Parse the trimmed date with the first matching format into a (``form``, ``day``) struct."""
    date_text = F.trim(F.col("observation_date").cast("string"))

    def try_parse(format_name: str, pattern: str, replacement: str) -> Column:
        parsed = parse_date(F.regexp_replace(date_text, pattern, replacement))
        return F.when(
            parsed.isNotNull(),
            F.struct(F.lit(format_name).alias("form"), parsed.alias("day")),
        )

    return F.coalesce(
        *[
            try_parse(format_name, *rule)
            for format_name, rule in FALLBACK_DATE_FORMATS.items()
        ]
    )
