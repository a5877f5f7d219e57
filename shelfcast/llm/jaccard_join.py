"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Documents are reduced to their shared tokens (``shingles``). Those with enough shared tokens are
grouped by similarity, and only candidate group pairs are compared (``token_groups``). Grouping
only affects performance; the result is exact apart from 64-bit hash collisions.

Sets of sizes m and n match at ``percent`` p if their overlap is at least p (m + n) / (100 + p).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import (
    prepare_document_texts,
    materialize_and_cleanup,
    disable_broadcast,
    deduplicate_by_id,
)
from shelfcast.llm.shingles import build_shingle_profiles
from shelfcast.llm.token_groups import TokenGroups
from shelfcast.operators.ordering import deduplicate_by_key
from shelfcast.operators.skew import salted_left_join
from shelfcast.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Larger clusters of similar documents are split into groups of roughly this size.
GROUP_SIZE = 512


class JaccardJoin:
    """Find document pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased, and a text shorter than a shingle becomes a single shingle. Null
    texts and texts with no words have an empty set and never match. Long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
        group_size: int = GROUP_SIZE,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._documents = documents
        self._shingle_words = shingle_words
        self._percent = percent
        self._group_size = group_size

    @cached_property
    def members(self) -> DataFrame:
        """Each document's ``n_shingles`` and the ``representative_id`` used for it in matching.

        Equivalent documents (same ``twin_key``) are represented by their minimum id. They match
        each other and differ only in an equal number of shingles unique to each document, so
        their matches with all other documents are identical.
        """
        documents = self._profiles.select("doc_id", "n_shingles", "twin_key")
        duplicate_groups = documents.groupBy("twin_key").agg(
            F.min("doc_id").alias("least_twin"), F.count("*").alias("n_twins")
        )
        duplicate_groups = materialize(duplicate_groups.filter(F.col("n_twins") > 1))
        joined = salted_left_join(
            documents, duplicate_groups, "twin_key", "n_twins", ["doc_id"]
        )
        representative = F.coalesce("least_twin", "doc_id").alias("representative_id")
        return joined.select("doc_id", "n_shingles", representative)

    def pairs(self) -> DataFrame:
        """Return matching representative pairs (``doc_id`` < ``other_id``) with ``similarity``."""
        edges = self._groups.links(self._groups.candidate_tiles())
        id_columns = ("doc_id", "other_id")
        ordered = edges.select(
            F.least(*id_columns), F.greatest(*id_columns), "similarity"
        )
        return ordered.toDF(*edges.columns).distinct()

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (its component's minimum id).

        Edges between already connected documents are redundant, so the first pass compares each
        group only with itself and two hubs. This connects large near-duplicate clusters in linear
        time. The second pass compares the candidate groups that are still disconnected.
        """
        initial_tiles = materialize(
            self._groups.own_tiles().union(self._groups.hub_tiles())
        )
        roots = connected_components(self._groups.forest(initial_tiles))
        groups = self._groups.regrouped(roots)
        remaining_tiles = groups.candidate_tiles(roots).join(
            initial_tiles, initial_tiles.columns, "anti"
        )
        new_edges = materialize(groups.forest(remaining_tiles))
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges))
        joined = self.members.join(
            roots, F.col("representative_id") == F.col("node"), "left"
        )
        component_id = F.coalesce("component_id", "representative_id").alias(
            "component_id"
        )
        return joined.select("doc_id", "n_shingles", component_id)

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each document's shingle count, deduplication key and, if it could match, its tokens."""
        size, percent = F.col("n_shingles"), self._percent
        n_shared = F.aggregate(
            "tokens.weight", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        can_match = (size > 0) & (100 * n_shared >= percent * size)
        can_match_same_size = (size > 0) & (
            (100 + percent) * n_shared >= 2 * percent * size
        )
        dedup_key = F.struct(
            "n_shingles", "tokens", F.when(~can_match_same_size, F.col("doc_id"))
        )
        profiles = build_shingle_profiles(
            prepare_document_texts(self._documents), self._shingle_words
        ).select(
            "doc_id",
            "n_shingles",
            F.unhex(F.sha2(F.to_json(dedup_key), 256)).alias("twin_key"),
            F.when(can_match, F.col("tokens")).alias("tokens"),
        )
        return materialize(profiles)

    @cached_property
    def _groups(self) -> TokenGroups:
        """Representatives that could match another representative, grouped by similarity.

        Tokens are ordered by ascending frequency. The overlap of two sets is bounded by the
        ``remaining`` value of their rarest shared token: its weight plus that of all later tokens.
        """
        candidates = self._profiles.filter(F.col("tokens").isNotNull())
        postings = deduplicate_by_key(candidates, ["twin_key"], ["doc_id"]).select(
            "doc_id", "n_shingles", F.inline("tokens")
        )
        doc_frequencies = postings.groupBy("token").count().filter(F.col("count") > 1)
        doc_frequencies = materialize(
            doc_frequencies.withColumn("n_holders", F.col("count"))
        )
        joined = salted_left_join(
            postings, doc_frequencies, "token", "count", ["doc_id"]
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("n_holders"), "token"
        )
        size = F.col("n_shingles")
        n_shared = F.col("n_shared")
        percent = self._percent
        # Weighted MinHash: sets with more overlap are more likely to get the same anchor token.
        # Exclude the rarest tokens, since that is where near-duplicates differ.
        is_core = 100 * (F.col("remaining") - F.col("weight")) < percent * size
        weighted_hash = F.when(
            is_core, -F.log((F.xxhash64("token") / 2.0**64) + 0.5) / F.col("weight")
        )
        token_sets = materialize(
            joined.filter(F.col("n_holders").isNotNull())
            .withColumn("remaining", F.sum("weight").over(frequency_window))
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.collect_list(F.struct("token", "weight", "remaining")).alias(
                    "tokens"
                ),
                F.sum("weight").alias("n_shared"),
                F.min_by("token", weighted_hash).alias("anchor"),
            )
            .filter(100 * n_shared >= percent * size)
        )
        # Separate sets that can only match smaller sets, as they would loosen the group bounds.
        can_match_same_size = (100 + percent) * n_shared >= 2 * percent * size
        clustered = token_sets.withColumn(
            "cluster", F.xxhash64("anchor", can_match_same_size)
        )
        return TokenGroups(clustered, percent, self._group_size)


def near_duplicate_components(documents: DataFrame, **settings: int) -> DataFrame:
    """Materialize ``JaccardJoin.components`` and clean up the join's scratch tables."""
    return materialize_and_cleanup(
        documents.sparkSession, JaccardJoin(documents, **settings).components
    )


def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns."""
    components = near_duplicate_components(documents, **settings)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return deduplicate_by_id(documents).join(
        disable_broadcast(canonical_ids), "doc_id", "left_semi"
    )
