"""Candidate generation and comparison for groups of sets, using a token-group matrix.

Each group stores the union of its members' tokens. The matrix records which groups contain a token
and the overlap bound it implies, which yields the group pairs that may contain a link. The unions
then bound each query's overlap with a group. Members are compared only if both filters pass.

A *tile* is a pair of groups, ``group_id`` and ``other_group``, that one task compares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import group_overlap
from shelfcast.llm.corpus import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

# Approximate maximum number of tokens per group, regardless of member count.
_TOKENS_PER_GROUP = 100_000
_TILE_KEY = ("group_id", "other_group")


def _materialize_token_matrix(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Materialize the matrix entries that can be a link's rarest shared token (prefix filtering).

    Among the members containing the token, ``smallest`` is the minimum set size, ``reach`` is the
    maximum size of a set they could match through it, and ``n_indexed`` counts those that could be
    the smaller set in that match. Boilerplate tokens are frequent, so they get no entry from a
    document with enough other content.
    """
    size = F.col("n_shingles")
    remaining = F.col("remaining")
    max_match_size = F.floor(remaining * (100 + threshold_pct) / threshold_pct) - size
    return materialize(
        sets.select("group_id", "n_shingles", F.inline("tokens"))
        .filter(100 * remaining >= threshold_pct * size)
        .groupBy("token", "group_id")
        .agg(
            F.min(size).alias("smallest"),
            F.max(max_match_size).alias("reach"),
            F.count_if(max_match_size >= size).alias("n_indexed"),
        )
    )


def _distinct_group_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct unordered group pairs, excluding self-pairs."""
    non_self_pairs = pairs.filter(F.col("group_id") != F.col("other_group"))
    return (
        non_self_pairs.select(F.greatest(*_TILE_KEY), F.least(*_TILE_KEY))
        .toDF(*_TILE_KEY)
        .distinct()
    )


def _with_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _group_load(group_size: int) -> Column:
    """Return the number of groups needed by set count or token count, whichever is greater."""
    return F.greatest(
        F.count("*") / group_size, F.sum(F.size("tokens")) / _TOKENS_PER_GROUP
    )


def _assign_groups(
    sets: DataFrame, threshold_pct: int, group_size: int
) -> list[DataFrame]:
    """Return the sets with a ``group_id``, the materialized groups, and the token-group matrix."""
    sizes = sets.groupBy("cluster").agg(
        F.ceil(_group_load(group_size)).alias("n_groups")
    )
    large_clusters = materialize(sizes.filter(F.col("n_groups") > 1))
    group_id = F.xxhash64("cluster", F.pmod(F.xxhash64("doc_id"), "n_groups"))
    assigned = sets.join(large_clusters, "cluster", "left").withColumn(
        "group_id", group_id
    )
    grouped = assigned.groupBy("group_id")
    packed = grouped.applyInArrow(group_overlap.pack_group, group_overlap.GROUP_SCHEMA)
    return [
        assigned,
        materialize(packed),
        _materialize_token_matrix(assigned, threshold_pct),
    ]


class TokenGroups:
    """Sets partitioned into groups by ``cluster``. Oversized clusters are split across groups.

    A set has ``doc_id``, ``n_shingles`` and ``tokens``. Each token has a weight and ``remaining``.
    """

    def __init__(self, sets: DataFrame, threshold_pct: int, group_size: int):
        self._percent = threshold_pct
        self._group_size = group_size
        self._sets, self._groups, self._matrix = _assign_groups(
            sets, threshold_pct, group_size
        )

    def regrouped(self, roots: DataFrame) -> TokenGroups:
        """Regroup large clusters so that each large connected component gets its own groups.

        Otherwise a few outliers in each group would stop any of them from counting as connected.
        All other materialized groups are reused unchanged.
        """
        large_cluster_sets = self._sets.filter(F.col("n_groups").isNotNull())
        stale_groups = materialize(large_cluster_sets.select("group_id").distinct())
        if stale_groups.isEmpty():
            return self
        with_roots = _with_root(large_cluster_sets, roots)
        loads = with_roots.groupBy("cluster", "root").agg(
            _group_load(self._group_size).alias("load")
        )
        large_components = materialize(loads.filter(F.col("load") >= 0.5))
        subcluster = F.xxhash64(
            "cluster", F.when(F.col("load").isNotNull(), F.col("root"))
        )
        with_loads = with_roots.join(large_components, ["cluster", "root"], "left")
        sets = materialize(
            with_loads.select(
                "doc_id", "n_shingles", "tokens", subcluster.alias("cluster")
            )
        )

        previous = self._sets, self._groups, self._matrix
        result = copy(self)
        result._sets, result._groups, result._matrix = (
            old.join(stale_groups, "group_id", "anti").select(*new.columns).union(new)
            for old, new in zip(
                previous, _assign_groups(sets, self._percent, self._group_size)
            )
        )
        return result

    def own_tiles(self) -> DataFrame:
        """Pair each group with itself."""
        return self._groups.select("group_id", F.col("group_id").alias("other_group"))

    def hub_tiles(self) -> DataFrame:
        """Pair each group with its likeliest matches, by ``n_indexed`` and ``reach / smallest``."""
        metrics = {
            "fullest": F.col("n_indexed"),
            "farthest": F.col("reach") / F.col("smallest"),
        }
        agg_exprs = [
            F.max(F.struct(metric, "group_id")).alias(name)
            for name, metric in metrics.items()
        ]
        token_hubs = materialize(
            self._matrix.filter("n_indexed > 0").groupBy("token").agg(*agg_exprs)
        )
        hubs = F.array(*[F.max(name)["group_id"] for name in metrics]).alias("hubs")
        group_hubs = (
            self._matrix.join(token_hubs, "token").groupBy("group_id").agg(hubs)
        )
        return _distinct_group_pairs(
            group_hubs.withColumn("other_group", F.explode("hubs"))
        )

    def candidate_tiles(self, roots: DataFrame | None = None) -> DataFrame:
        """Return tiles the matrix cannot prune, excluding those within one component of ``roots``.

        Groups fully contained in the same component share a ``side``. Each token's entries are
        aggregated by side before the join, so pairs within a side are never generated.
        """
        side = F.struct(F.lit(False).alias("is_united"), "group_id")
        sides = self._groups.select("group_id", side.alias("side"))
        if roots is not None:
            is_connected = (F.min("root") == F.max("root")).alias("is_united")
            side_id = F.when(is_connected, F.min("root")).otherwise(F.col("group_id"))
            grouped = _with_root(self._sets, roots).groupBy("group_id")
            sides = materialize(
                grouped.agg(F.struct(is_connected, side_id).alias("side"))
            )

        entries = materialize(self._matrix.join(sides, "group_id"))
        indexed = entries.filter("n_indexed > 0").withColumnsRenamed(
            {"side": "other_side", "group_id": "other_group"}
        )
        side_bounds = indexed.groupBy("token", "other_side").agg(
            F.min("smallest").alias("other_smallest"),
            F.max("reach").alias("other_reach"),
        )
        candidates = entries.join(side_bounds, "token").filter(
            (F.col("side") != F.col("other_side"))
            & (F.col("other_smallest") <= F.col("reach"))
            & (F.col("smallest") <= F.col("other_reach"))
        )
        postings = indexed.select("token", "other_side", "other_group")
        self_tiles = sides.filter(~F.col("side.is_united")).select(
            "group_id", "group_id"
        )
        return _distinct_group_pairs(
            candidates.join(postings, ["token", "other_side"])
        ).union(self_tiles)

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return the links in ``tiles``, in one or both directions, with their ``similarity``."""
        schema = "doc_id long, other_id long, similarity double"
        return self._compare(tiles, group_overlap.listed_links, schema)

    def forest(self, tiles: DataFrame) -> DataFrame:
        """Return edges that preserve the links' connectivity, at most two per document and tile."""
        return self._compare(
            tiles, group_overlap.spanning_stars, "doc_id long, other_id long"
        )

    def _compare(
        self, tiles: DataFrame, select_edges: Callable, schema: str
    ) -> DataFrame:
        threshold_pct = self._percent
        column_names = [field.split()[0] for field in schema.split(",")]

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in batch.to_struct_array():
                    if links := group_overlap.compare_groups(
                        tile.as_py(), threshold_pct
                    ):
                        yield pa.record_batch(select_edges(links), names=column_names)

        queries = self._groups.selectExpr(
            "group_id", "union query_union", "members queries"
        )
        targets = self._groups.withColumnRenamed("group_id", "other_group")
        # Outer joins stream the tiles. An inner join might stream a hub and buffer all its copies.
        joined = tiles.join(queries, "group_id", "left").join(
            targets, "other_group", "left"
        )
        repartitioned = joined.repartition(
            get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
        )
        return repartitioned.mapInArrow(compare_tiles, schema)
