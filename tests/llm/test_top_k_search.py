"""Tests for pruned top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.definitions import NEAREST_VECTORS_SQL
from shelfcast.llm.top_k_search import Hits, Segment, quantize, search_top_k
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: min(
                max(sum(map(int.__mul__, vectors[query_id], vector)), -(2**63)),
                2**63 - 1,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("k", "sizes"), [(10, ()), (3, (2, 50, 4)), (1, (1, 400, 100))]
)
def test_search_matches_brute_force_with_many_ties_across_size_settings(
    spark, k, sizes
):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 4))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    hits_df = search_top_k(vectors_df, vectors_df.filter("vec_id % 25 = 0"), k, *sizes)
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, range(0, 900, 25), k
    )


def test_prunes_blocks_that_cannot_contain_top_k_hits():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (64, 16)).repeat(64, axis=0)
    vectors = centroids + rng.integers(-20, 20, centroids.shape)
    blocks = vectors.reshape(-1, 8, 16)
    segment = Segment(
        np.arange(4096), [vectors, blocks.max(axis=1), blocks.min(axis=1)], 8
    )
    ids, _ = segment.best(vectors[100], 100, 10)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), [100], 10)
    assert ids.tolist() == [hit[2] for hit in expected]
    assert segment.n_blocks_scored < len(blocks) / 10

    high_score_hits, segment.n_blocks_scored = (
        Hits(np.array([-1]), np.array([10**12])),
        0,
    )
    assert segment.best(vectors[100], 100, 1, high_score_hits).ids == [-1]
    assert segment.n_blocks_scored == 0


def test_handles_edge_case_rows(spark):
    embeddings = [
        (0, [0.5, -0.0001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, []),
        (6, [1.0]),
        (7, [1.0, 1.0, 1.0]),
        (7, [1.0, 1.0, 1.0]),
        (8, [2.0**40, 2.0**-10]),
        (9, [-(2.0**100), 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = {
        0: [512, -1],
        5: [],
        6: [1024],
        7: [1024] * 3,
        8: [2**50, 1],
        9: [-(2**63), 0],
    }
    vectors_df = quantize(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, embeddings))
    )
    assert sorted(map(tuple, vectors_df.collect())) == list(vectors.items())
    hits_df = search_top_k(vectors_df, vectors_df)
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, vectors, 10
    )


def test_returns_no_hits_without_candidates_or_queries(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search_top_k(vectors_df, queries_df).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.1"
    expected = run_sql(sf_dir, "embeddings", NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, str(sf_dir)), expected)
