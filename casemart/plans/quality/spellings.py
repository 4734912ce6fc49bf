"""Find and merge location spelling variants, which the loader stores as separate members."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.names import canonical_name, folded_name
from casemart.operators.components import connected_components
from casemart.operators.joins import lookup_join
from casemart.operators.star import Star
from casemart.schemas import DIM_DATE, DIM_LOCATION, FACT_CASES, LOCATION_COLUMNS, Table
from casemart.scratch import materialize
from casemart.sources.store import Transaction, Snapshot
from casemart.sources.warehouse import Warehouse, new_warehouse, open_star

LOCATION_ID_MAP = Table(
    "location_id_map", {"location_id": "bigint", "surviving_id": "bigint"}
)


def merge_location_spellings(
    spark: SparkSession, warehouse: Warehouse, output_path: str | None = None
) -> DataFrame:
    """Copy the warehouse to ``output_path``, merging locations whose names differ only in case,
    whitespace or Unicode form. The oldest member survives, and facts are remapped to its key.

    The copy includes ``location_id_map`` for consumers that still use old keys. Returns each
    surviving member with its totals and the number of ``members`` merged into it.
    """
    star = open_star(spark, warehouse)
    transaction = Transaction(spark, new_warehouse(spark, output_path))
    if isinstance(warehouse, str):
        transaction.inherit(Snapshot(spark, warehouse).batches())

    normalized = _normalize_location_names(star.locations, canonical_name)
    surviving_ids = normalized.groupBy(*LOCATION_COLUMNS).agg(
        F.min("location_id").alias("surviving_id")
    )
    transaction.overwrite(
        LOCATION_ID_MAP, lookup_join(normalized, surviving_ids, LOCATION_COLUMNS)
    )
    id_map = transaction.read(LOCATION_ID_MAP)

    retired_ids = materialize(
        id_map.where(F.col("location_id") != F.col("surviving_id"))
    )
    facts = lookup_join(star.facts, retired_ids, ["location_id"], "left")
    remapped_facts = facts.withColumn(
        "location_id", F.coalesce("surviving_id", "location_id")
    )
    transaction.overwrite(
        DIM_LOCATION, star.locations.join(retired_ids, "location_id", "left_anti")
    )
    transaction.overwrite(DIM_DATE, star.dates)
    transaction.overwrite(FACT_CASES, remapped_facts)
    transaction.commit()

    merged_star = Star(transaction.read)
    surviving_id = F.col("surviving_id").alias("location_id")
    member_counts = id_map.groupBy(surviving_id).agg(F.count("*").alias("members"))
    return (
        merged_star.locations.join(member_counts, "location_id")
        .join(merged_star.totals_by("location_id"), "location_id", "left")
        .fillna(0)
    )


def location_alias_groups(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Cluster each country's locations by transitively linking provinces within edit distance 1.

    Case and surrounding spaces are ignored. The group ID is its smallest ``location_id``. Groups
    are merge candidates that need manual review, as near-identical names can be distinct places.
    """
    normalized = _normalize_location_names(
        open_star(spark, warehouse).locations, folded_name
    )
    distinct_names = normalized.groupBy(*LOCATION_COLUMNS).agg(
        F.min("location_id").alias("name_id")
    )
    same_name_edges = lookup_join(normalized, distinct_names, LOCATION_COLUMNS).select(
        "location_id", "name_id"
    )
    components = connected_components(
        same_name_edges.union(_build_one_edit_edges(distinct_names))
    )

    with_roots = normalized.join(
        components, F.col("location_id") == F.col("node"), "left"
    )
    grouped = with_roots.select(
        "location_id", F.coalesce("root", "location_id").alias("group_id")
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    return lookup_join(grouped, non_root_counts, ["group_id"], "left").select(
        "location_id",
        "group_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
    )


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all distinct names at edit distance 1, without pairwise comparison.

    Each name is exploded into every pattern formed by substituting or inserting one wildcard.
    Names are one edit apart if and only if they share a pattern, so it suffices to link each name
    to the pattern's lowest ``name_id``. A pattern matches at most one name per possible character.
    """
    province = F.col("province_state")
    prefix_length = F.col("cut")
    skip_length = F.col("skipped")
    pattern = [
        "country_region",
        F.left(province, prefix_length),
        F.substr(province, prefix_length + skip_length + 1),
    ]
    # Hash patterns to 128-bit fingerprints so that shuffle size is not quadratic in name length.
    fingerprint = {f"hash_{seed}": F.xxhash64(F.lit(seed), *pattern) for seed in (1, 2)}
    return (
        names.withColumn("skipped", F.explode(F.lit([0, 1])))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(province))))
        .where(prefix_length + skip_length <= F.length(province))
        .withColumns(fingerprint)
        .select("name_id", F.min("name_id").over(Window.partitionBy(*fingerprint)))
    )


def _normalize_location_names(
    locations: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    normalized_columns = [
        normalize(F.col(name)).alias(name) for name in LOCATION_COLUMNS
    ]
    return materialize(locations.select("location_id", *normalized_columns))
