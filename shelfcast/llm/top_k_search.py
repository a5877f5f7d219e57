"""Exact top-k inner-product search with block-max pruning.

Vectors are split into small blocks of consecutive ids. Each block stores a forward index (its
vectors) and the maximum weight of each term. Each dimension has two terms, one for each sign of
the query weight. The dot product of the query weights and the block maxima is an upper bound on
every score in the block, so blocks are scored in descending bound order until the bound drops
below the k-th best score.

Blocks are stored in segments. The work is partitioned into a grid whose cells each hold one query
batch and a few segments, so memory is bounded regardless of the size of either side. Each query
keeps a running top-k across segments, so a cell emits at most k rows per query.

Pruning is effective when neighbouring ids have similar or sparse vectors, and has little effect on
dense random vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import deduplicate_by_id, get_shuffle_partitions
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.sources.scratch import materialize

BLOCK_SIZE = 8
SEGMENT_SIZE = 2048
QUERIES_PER_BATCH = 8192
_SEGMENTS_PER_CELL = 16
# Number of blocks scored together to amortize numpy call overhead.
_BLOCKS_PER_STEP = 16
_LONG = np.iinfo(np.int64)

_SEGMENT_SCHEMA = (
    "ids array<long>, width long, forward binary, maxima binary, minima binary"
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` component as ``floor(scale * x)``.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids
    keep the greatest vector. Values that overflow a long are clamped to its range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(math.inf))
    valid_df = deduplicate_by_id(embeddings.filter(is_finite), "vec_id", "embedding")
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _as_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def build_segments(vectors: DataFrame, block_size: int, segment_size: int) -> DataFrame:
    """Build one row per range of up to ``segment_size`` ids, with its vectors and block min/max."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), segment_size):
                rows = batch.slice(start, segment_size)
                forward_index = _as_matrix(rows["vector"])
                block_starts = np.arange(0, len(rows), block_size)
                yield pa.record_batch(
                    {
                        "ids": [rows["vec_id"].to_numpy()],
                        "width": [forward_index.shape[1]],
                        "forward": [forward_index.tobytes()],
                        "maxima": [
                            np.maximum.reduceat(forward_index, block_starts).tobytes()
                        ],
                        "minima": [
                            np.minimum.reduceat(forward_index, block_starts).tobytes()
                        ],
                    }
                )

    sorted_vectors = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return sorted_vectors.mapInArrow(index_partition, _SEGMENT_SCHEMA)


class Hits(NamedTuple):
    """The running top-k results of a query, in descending score order."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)


class Segment:
    """An in-memory search index over a range of vectors."""

    def __init__(self, ids: np.ndarray, matrices: list[np.ndarray], block_size: int):
        self.ids, self.block_size = ids, block_size
        self.forward, self.maxima, self.minima = matrices
        self.n_blocks_scored = 0
        self._largest = max(int(self.maxima.max()), -int(self.minima.min()))

    def best(
        self, query: np.ndarray, query_id: int, k: int, current_hits: Hits = Hits()
    ) -> Hits:
        """Merge this segment into ``current_hits`` and keep the top ``k``. Skips ``query_id``."""
        if np.abs(query.astype(float)).sum() * self._largest > _LONG.max / 2:
            query = query.astype(object)
        bounds = _saturate_to_int64(
            self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(query, 0)
        )
        block_order = np.argsort(~bounds, kind="stable")
        ids, scores = current_hits
        for start in range(0, len(block_order), _BLOCKS_PER_STEP):
            kth_score = scores[-1] if len(scores) == k else _LONG.min
            blocks = block_order[start : start + _BLOCKS_PER_STEP]
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            blocks = blocks[bounds[blocks] >= kth_score]
            if not len(blocks):
                break
            self.n_blocks_scored += len(blocks)
            rows = (
                blocks[:, None] * self.block_size + np.arange(self.block_size)
            ).ravel()
            rows = rows[rows < len(self.ids)]
            dot_products = _saturate_to_int64(self.forward[rows] @ query)
            is_candidate = (dot_products >= kth_score) & (self.ids[rows] != query_id)
            ids = np.concatenate([ids, self.ids[rows[is_candidate]]])
            scores = np.concatenate([scores, dot_products[is_candidate]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return Hits(ids, scores)


def _saturate_to_int64(values: np.ndarray) -> np.ndarray:
    """Clamp and cast Python integers, used to avoid overflow, to int64. No-op for int64 input."""
    return (
        values.clip(_LONG.min, _LONG.max).astype(np.int64)
        if values.dtype == object
        else values
    )


def _search_cell(
    segments: pa.Table, queries: pa.Table, k: int, block_size: int
) -> pa.Table:
    """Return the top ``k`` hits per query across the segments of one grid cell."""
    query_ids = queries["vec_id"].to_numpy()
    width = segments["width"].to_numpy().max(initial=1)
    vectors = _as_matrix(queries["vector"].combine_chunks(), width)
    results = [Hits()] * len(query_ids)
    for record in chain.from_iterable(
        batch.to_struct_array() for batch in segments.to_batches()
    ):
        width = record["width"].as_py()
        matrices = [
            np.frombuffer(record[name].as_py(), np.int64).reshape(-1, width)
            for name in ("forward", "maxima", "minima")
        ]
        segment = Segment(record["ids"].values.to_numpy(), matrices, block_size)
        states = zip(vectors[:, :width], query_ids, results)
        results = [
            segment.best(vector, query_id, k, hits) for vector, query_id, hits in states
        ]
    ids, scores = map(np.concatenate, zip(Hits(), *results))
    n_hits = np.array([len(hits.ids) for hits in results], np.int64)
    return pa.table(
        {"query_id": query_ids.repeat(n_hits), "vec_id": ids, "score": scores}
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_size: int = BLOCK_SIZE,
    segment_size: int = SEGMENT_SIZE,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the form returned by ``quantize``, which removes nulls and duplicates.
    The vector with the query's own id is excluded, and ties are broken by the smaller id. The
    block, segment and batch sizes do not affect the result.

    Shorter vectors are zero-padded, and scores that overflow a long are clamped to its range.
    Extra columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search(segments: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_cell(segments, queries, k, block_size)

    segments = build_segments(
        vectors.select("vec_id", "vector"), block_size, segment_size
    )
    segments = materialize(segments.withColumn("first_id", F.col("ids")[0]))
    n_grid_rows = max(math.ceil(queries.count() / queries_per_batch), 1)
    n_tasks = get_shuffle_partitions(vectors.sparkSession)
    n_grid_columns = math.ceil(
        max(segments.count() / _SEGMENTS_PER_CELL, n_tasks / n_grid_rows)
    )

    # Segments are large, so explode only their ids across the grid rows and join the data back.
    segments = segments.select(
        "first_id",
        F.explode(F.sequence(F.lit(0), F.lit(n_grid_rows - 1))).alias("grid_row"),
        F.pmod(F.hash("first_id"), F.lit(n_grid_columns)).alias("grid_column"),
    ).join(segments, "first_id", "left")
    query_batches = queries.select(
        "vec_id",
        "vector",
        F.pmod(F.hash("vec_id"), F.lit(n_grid_rows)).alias("grid_row"),
        F.explode(F.sequence(F.lit(0), F.lit(n_grid_columns - 1))).alias("grid_column"),
    )
    cell_key = ["grid_row", "grid_column"]
    cells = segments.groupBy(*cell_key).cogroup(query_batches.groupBy(*cell_key))
    hits = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
