"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are compared in size-banded tiles (see :class:`casemart.llm.shingles.Tile`). Tiling the whole
corpus would be quadratic, so three steps first reduce the candidates without losing any matches:

1. Deduplication: documents with identical shingle sets share one representative.
2. Pruning: a set is excluded if its sample has too many shingles that occur in no other set.
3. Blocking: matching sets share one of their rarest shingles, which puts them in the same block.

The cost is quadratic only in sets of one block and size band that are similar but not connected.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.measures import sum_columns
from casemart.functions.values import named
from casemart.llm import tasks
from casemart.llm.contraction import label_components
from casemart.llm.documents import (
    MAX_DOC_ID,
    find_singleton_items,
    document_key,
    unique_column_name,
    valid_text,
)
from casemart.llm.shingles import Similarity, Tile
from casemart.llm.workspace import workspace
from casemart.operators.joins import lookup_join, prefilter_by_keys
from casemart.scratch import materialize

# Approximate maximum number of shingles per chunk. A tile is a pair of chunks from one group.
CHUNK_SHINGLES = 1 << 18
# Target number of chunks per group, subject to the limits on sets per chunk. More chunks increase
# parallelism, but every set is replicated to one tile per chunk.
CHUNKS_PER_GROUP = 8
MIN_CHUNK_SETS, MAX_CHUNK_SETS = 32, 1024
_GROUP_KEYS = ["block", "band"]
_TILE_KEYS = [*_GROUP_KEYS, "low_chunk", "high_chunk"]


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    The component id is the smallest id in the row's connected component, including its own, and
    the size is a row count. ``is_first`` flags the component's first ``document`` in corpus order.
    The similarity threshold is inclusive.

    Null texts and texts without words have no shingles and never match. Null ids sort last, so a
    component id is null only if the component has no other id. Different texts with the same id
    are separate documents, and duplicate rows are all returned. Empty input produces an empty
    result. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist:
        corpus = _Corpus.of(docs, similarity, chunk_shingles)
        labels = _with_component_labels(corpus.sets.where("may_link"), corpus.connect())
        components = materialize(
            labels.groupBy("label").agg(
                F.min("document").alias("first"), *sum_columns("count")
            )
        )
        members = labels.select("digest", "label")
        candidate_sets = lookup_join(
            members, components, ["label"], key_counts=components
        ).drop("label")
        pruned_sets = corpus.sets.where("NOT may_link").withColumnRenamed(
            "document", "first"
        )
        by_digest = candidate_sets.unionByName(
            pruned_sets.select(*candidate_sets.columns)
        )
        rows = lookup_join(
            corpus.rows, by_digest, ["digest"], "left", key_counts=corpus.sets
        )
        first_doc = F.coalesce("first", "document")
        min_doc_id = F.when(first_doc["id"] != MAX_DOC_ID, first_doc["id"]).otherwise(
            F.col("doc_id")
        )
        return persist(
            rows.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                min_doc_id.alias("component_id"),
                F.coalesce("count", F.lit(1)).alias("component_size"),
                (first_doc == F.col("document")).alias("is_first"),
                "document",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from rows to sets.

    The first DataFrame has one row per pair: ``left`` and ``right`` set ids, ``n_common`` and
    ``n_union``. The second has ``doc_id`` and ``set_id``, which is null for texts without words.
    Edge cases are handled as in :func:`find_similarity_components`, which is much cheaper for
    large groups.
    """
    with workspace(docs.sparkSession) as persist:
        corpus = _Corpus.of(docs, similarity, chunk_shingles)
        members = lookup_join(
            corpus.rows, corpus.sets.select("digest", "set_id"), ["digest"], "left"
        )
        return persist(corpus.links()), persist(members.select("doc_id", "set_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first row of each :func:`find_similarity_components` component, with all columns."""
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    duplicates = find_similarity_components(docs, similarity).where(~F.col("is_first"))
    # Rows with the same document key may differ in other columns, so break ties deterministically.
    tiebreaker = F.to_json(F.struct(*map(named, docs.drop("text").columns)))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .where(F.col(row_num_col) == 1)
        .join(
            duplicates.select(F.col("document").alias(key_col)).distinct(),
            key_col,
            "left_anti",
        )
        .drop(key_col, row_num_col)
    )


@dataclass(frozen=True)
class _Corpus:
    """Intermediate DataFrames used to build tiles.

    ``rows`` has the ``digest`` of each input row's set, and ``sets`` maps digests to ``set_id``.
    For candidate sets, ``shingles`` holds their shingles and ``seats`` their group assignments.
    """

    similarity: Similarity
    chunk_shingles: int
    rows: DataFrame
    sets: DataFrame
    shingles: DataFrame
    seats: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: Similarity, chunk_shingles: int
    ) -> "_Corpus":
        texts = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            document_key().alias("document"),
            valid_text().alias("text"),
        )
        with workspace(docs.sparkSession) as persist:
            profiles = materialize(_build_shingle_profiles(texts, similarity))
            rows = persist(profiles.drop("sample", "spare"))
            sets = persist(_flag_candidate_sets(materialize(_distinct_sets(profiles))))
        shingle_set = tasks.map_texts(
            similarity.shingle_sets, F.col("text"), "array<bigint>"
        )
        candidate_sets = sets.where("may_link").select("document", "set_id", "size")
        shingles = materialize(
            prefilter_by_keys(texts, candidate_sets.select("document"))
            .join(candidate_sets, "document")
            .select("set_id", "size", shingle_set.alias("shingles"))
            .dropDuplicates(["set_id"])
        )
        blocks = _with_component_labels(
            shingles.select("set_id", "size"),
            _build_prefix_blocks(shingles, similarity),
        )
        return cls(
            similarity,
            chunk_shingles,
            rows,
            sets,
            shingles,
            _assign_size_bands(blocks, similarity),
        )

    def connect(self) -> DataFrame:
        """Return the connected components of the similarity graph as ``node`` and ``root``.

        The first pass compares only within and between adjacent chunks. This fully covers small
        groups and connects most of a large group of near-duplicates, so the second pass can skip
        comparisons between those members.
        """
        groups = self._groups(self.seats, MIN_CHUNK_SETS)
        roots = label_components(self._merges(self._tiles(self.seats, groups, reach=1)))
        large_groups = groups.where(F.col("open_chunks") > 2)
        if large_groups.isEmpty():
            return roots

        assignments = materialize(
            _with_component_labels(
                lookup_join(
                    self.seats, large_groups, _GROUP_KEYS, "left_semi", large_groups
                ),
                roots,
            )
        )
        most_common_labels = materialize(
            assignments.groupBy(*_GROUP_KEYS, "label")
            .count()
            .groupBy(*_GROUP_KEYS)
            .agg(F.max_by("label", "count").alias("commonest"))
        )
        assignments = lookup_join(
            assignments, most_common_labels, _GROUP_KEYS, key_counts=large_groups
        )
        assignments = assignments.withColumn(
            "is_settled", F.col("label") == F.col("commonest")
        )
        tiles = self._tiles(assignments, self._groups(assignments, MAX_CHUNK_SETS))
        return label_components(roots.unionByName(self._merges(tiles)))

    def links(self) -> DataFrame:
        similarity = self.similarity
        return tasks.map_groups(
            lambda batch: Tile(batch, similarity).links(),
            self._tiles(self.seats, self._groups(self.seats, MAX_CHUNK_SETS)),
            _TILE_KEYS,
            "left bigint, right bigint, n_common bigint, n_union bigint",
        )

    def _groups(self, assignments: DataFrame, max_chunk_sets: int) -> DataFrame:
        """Return the groups that have pairs to compare, with their chunk counts.

        ``settled_chunks`` covers sets already in the group's largest component (``is_settled``),
        and ``open_chunks`` covers the rest.
        """
        is_settled = F.col("is_settled")
        sets_per_chunk = F.least(
            F.count_if(~is_settled) / CHUNKS_PER_GROUP, F.lit(max_chunk_sets)
        )
        chunk_fraction = F.least(F.col("size") / self.chunk_shingles, F.lit(1))

        def count_chunks(condition: Column) -> Column:
            by_set_count = F.count_if(condition) / F.greatest(
                sets_per_chunk, F.lit(MIN_CHUNK_SETS)
            )
            return F.ceil(
                F.greatest(by_set_count, F.sum(F.when(condition, chunk_fraction)))
            )

        return materialize(
            assignments.groupBy(*_GROUP_KEYS)
            .agg(
                count_chunks(~is_settled).alias("open_chunks"),
                count_chunks(is_settled).alias("settled_chunks"),
                F.bool_and("is_guest").alias("only_guests"),
                F.count("*").alias("count"),
            )
            .where(
                (F.col("open_chunks") > 0)
                & ~F.col("only_guests")
                & (F.col("count") > 1)
            )
        )

    def _tiles(
        self, assignments: DataFrame, groups: DataFrame, reach: int | None = None
    ) -> DataFrame:
        """Hash-partition each group into chunks and replicate each set to its chunk's tiles.

        Sets flagged ``is_settled`` go into separate chunks, which are not paired with each other.
        If ``reach`` is given, only chunks whose indices differ by at most ``reach`` are paired.
        """
        is_settled = F.col("is_settled")
        chunk = F.col("chunk")
        partner = F.col("partner")
        open_chunks = F.col("open_chunks")
        settled_chunks = F.col("settled_chunks")
        set_hash = F.xxhash64("set_id")
        chunk_if_settled = F.when(
            is_settled, open_chunks + F.pmod(set_hash, settled_chunks)
        )
        min_partner = F.lit(0)
        max_partner = open_chunks + F.when(is_settled, 0).otherwise(settled_chunks) - 1
        if reach is not None:
            min_partner = F.greatest(min_partner, chunk - reach)
            max_partner = F.least(max_partner, chunk + reach)
        return (
            lookup_join(assignments, groups, _GROUP_KEYS, key_counts=groups)
            .withColumn(
                "chunk", chunk_if_settled.otherwise(F.pmod(set_hash, open_chunks))
            )
            .join(self.shingles.drop("size"), "set_id")
            .withColumn("partner", F.explode(F.sequence(min_partner, max_partner)))
            .withColumn("low_chunk", F.least(chunk, partner))
            .withColumn("high_chunk", F.greatest(chunk, partner))
            .select(*_TILE_KEYS, "chunk", "set_id", "label", "is_guest", "shingles")
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        similarity = self.similarity
        return tasks.map_groups(
            lambda batch: Tile(batch, similarity).merges(),
            tiles,
            _TILE_KEYS,
            "node bigint, root bigint",
        )


def _build_shingle_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    schema = "size bigint, digest binary, sample array<bigint>, spare bigint"
    profile = tasks.map_texts(similarity.profiles, F.col("text"), schema)
    return texts.withColumn("profile", profile).select(
        "doc_id", "document", "profile.*"
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its first ``document`` and row ``count``."""
    profile_aggs = [F.first(name).alias(name) for name in ("size", "sample", "spare")]
    return (
        profiles.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            F.count("*").alias("count"),
            *profile_aggs
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _flag_candidate_sets(sets: DataFrame) -> DataFrame:
    """Replace each set's sample with ``may_link``, false if too many of its shingles are unique."""
    sampled = sets.select("set_id", F.explode("sample").alias("shingle"))
    singletons_by_set = find_singleton_items(sampled, "shingle", "set_id").groupBy(
        "set_id"
    )
    return (
        sets.drop("sample")
        .join(singletons_by_set.agg(F.count("*").alias("unique")), "set_id", "left")
        .withColumn("may_link", F.coalesce("unique", F.lit(0)) <= F.col("spare"))
        .drop("unique", "spare")
    )


def _build_prefix_blocks(shingles: DataFrame, similarity: Similarity) -> DataFrame:
    """Build blocks by prefix filtering: connect sets whose rarest-first prefixes overlap.

    A shingle is in a set's prefix if it and the shingles after it are enough to meet the
    similarity threshold. The rarest shingle shared by two matching sets is in both prefixes. Each
    set is connected only to the ``leader`` (minimum set id) of each of its prefix shingles, which
    avoids enumerating pairs.
    """
    postings = shingles.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("count"), F.min("set_id").alias("leader"))
        .where(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "leader")
    return label_components(
        lookup_join(postings, shared_shingles, ["shingle"], key_counts=shared_shingles)
        .groupBy("set_id", "size", "count", "leader")
        .agg(F.count("*").alias("shingles"))
        .withColumn("left", F.sum("shingles").over(frequency_window))
        .where(100 * F.col("left") >= similarity.percent * F.col("size"))
        .select("set_id", "leader")
    )


def _assign_size_bands(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set to its size band and replicate it to the band below, flagged ``is_guest``.

    Each band is slightly wider than the maximum size ratio between two matching sets.
    """
    band = F.floor(F.log("size") / math.log(100.1 / similarity.percent))
    return materialize(
        blocks.withColumn("is_guest", F.explode(F.lit([False, True]))).select(
            F.col("label").alias("block"),
            (band - F.col("is_guest").cast("int")).alias("band"),
            "set_id",
            "size",
            "is_guest",
            F.col("set_id").alias("label"),
            F.lit(False).alias("is_settled"),
        )
    )


def _with_component_labels(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's component root as ``label``, defaulting to its own ``set_id``."""
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("root", "set_id")).drop("root")
