"""Loading a feed so that it replaces what the warehouse holds for the same places and days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.measures import sum_counts
from casemart.operators.cleaning import STANDARD_RULES, CleaningRules, get_valid_reports
from casemart.operators.grouping import aggregate_small_groups
from casemart.operators.joins import with_hash_join_hint, prune_keys_above_max
from casemart.operators.merging import replace_by_key
from casemart.plans.loading.loader import prepare_facts
from casemart.schemas import FACT_CASES, LOCATION_COLUMNS, TOTAL_COLUMNS
from casemart.scratch import materialize
from casemart.session import configured
from casemart.sources.feeds import read_feed
from casemart.sources.tables import Source
from casemart.sources.warehouse import begin_transaction, copy_warehouse, open_star

_FACT_KEYS = ["location_id", "date_id"]
# One open writer per date partition lets a task write up to a year of facts without sorting.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "12"}


def restate(
    spark: SparkSession,
    feed: Source,
    warehouse: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Merge ``feed`` into the warehouse in one commit and return the facts built from it.

    Unlike an append load, this is idempotent: a rerun replaces the previous run's facts.
    """
    txn = begin_transaction(spark, warehouse)
    facts = materialize(
        prepare_facts(txn, get_valid_reports(read_feed(spark, feed), rules))
    )
    with configured(spark, _UNSORTED_WRITE_CONF):
        txn.merge(FACT_CASES, facts, replace_by_key(_FACT_KEYS))
    txn.commit()
    return facts


def merge_restated_facts(
    spark: SparkSession, dataset: str, copy: str | None = None
) -> DataFrame:
    """Merge a dataset's feed into a copy of its warehouse; return totals by location and day.

    ``outcome`` indicates whether a day's facts were ``replaced``, ``inserted`` or ``kept``.
    """
    copy = copy_warehouse(spark, dataset, copy)
    previous_facts = open_star(spark, copy).facts
    restated = restate(spark, dataset, copy)
    star = open_star(spark, copy)

    # Keys without previous facts are always inserts, so only feed keys that may overlap are needed.
    candidate_keys = prune_keys_above_max(restated.select(*_FACT_KEYS), previous_facts)
    tagged = (
        star.facts.withColumn("origin", F.lit("stored"))
        .unionByName(
            _select_keys_with_origin(previous_facts, "before"), allowMissingColumns=True
        )
        .unionByName(
            _select_keys_with_origin(candidate_keys, "feed"), allowMissingColumns=True
        )
    )
    origin = F.col("origin")
    outcome = (
        F.when(~F.bool_or(origin == "before"), "inserted")
        .when(F.bool_or(origin == "feed"), "replaced")
        .otherwise("kept")
    )
    aggregations = [
        outcome.alias("outcome"),
        F.count_if(origin == "stored").alias("fact_rows"),
    ]
    all_keys = previous_facts.unionByName(restated).select(*_FACT_KEYS)
    daily_totals = aggregate_small_groups(
        tagged, all_keys, [*aggregations, *sum_counts()]
    )
    enriched = star.with_dates(daily_totals).join(
        with_hash_join_hint(star.facts, star.locations), "location_id"
    )
    return enriched.select(
        *LOCATION_COLUMNS, "full_date", "outcome", "fact_rows", *TOTAL_COLUMNS
    )


def _select_keys_with_origin(facts: DataFrame, origin: str) -> DataFrame:
    return facts.select(*_FACT_KEYS, F.lit(origin).alias("origin"))
