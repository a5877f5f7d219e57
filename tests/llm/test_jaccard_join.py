"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from shelfcast.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
)
from shelfcast.llm.token_groups import TokenGroups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - width + 1, bool(words))
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


def brute_force_similar_pairs(
    texts: dict, width: int = 5, percent: int = 75
) -> dict[tuple[int, int], float]:
    shingle_sets = {doc_id: shingles(texts[doc_id], width) for doc_id in sorted(texts)}
    return {
        (doc_id, other_id): len(a & b) / len(a | b)
        for (doc_id, a), (other_id, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_components(
    result_df, texts: dict, width: int = 5, percent: int = 75
) -> None:
    labels = reference_connected_components(
        texts, brute_force_similar_pairs(texts, width, percent)
    )
    expected = {i: (len(shingles(text, width)), labels[i]) for i, text in texts.items()}
    assert {
        i: (row.n_shingles, row.component_id)
        for i, row in collect_by_id(result_df).items()
    } == expected


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return edited_words


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate edited copies above and below the threshold, sliding-window chains and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id, cluster_size in enumerate([2, 3, 5, 9, 70]):
        words = generate_words(cluster_id, rng.randint(60, 140))
        texts += [
            apply_random_edits(words, rng.randint(0, 4), rng)
            for _ in range(cluster_size)
        ]
    chain_words = generate_words(10, 400)
    texts += [
        chain_words[start : start + rng.randint(70, 90)] for start in range(0, 300, 7)
    ]
    boilerplate = generate_words(11, 50)
    texts += [
        boilerplate + generate_words(100 + n, rng.randint(0, 25)) for n in range(50)
    ]
    texts += [generate_words(200 + n % 20, n % 7) for n in range(60)]
    return dict(zip(rng.sample(range(-100, 5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("seed", "width", "percent", "group_size"),
    [(1, 5, 75, 512), (2, 5, 75, 3), (3, 2, 50, 8), (4, 5, 100, 8), (5, 5, 85, 1)],
)
def test_components_match_brute_force(spark, seed, width, percent, group_size):
    texts = generate_near_duplicates(seed)
    join = JaccardJoin(documents(spark, texts), width, percent, group_size)
    assert_components(join.components(), texts, width, percent)


def test_pairs_and_members_cover_all_similar_pairs(spark):
    texts = generate_near_duplicates(6)
    join = JaccardJoin(documents(spark, texts), group_size=6)
    representatives = {
        i: row.representative_id for i, row in collect_by_id(join.members).items()
    }
    pairs = {
        (row.doc_id, row.other_id): row.similarity for row in join.pairs().collect()
    }
    expected = brute_force_similar_pairs(texts)

    assert pairs == pytest.approx({pair: expected[pair] for pair in pairs})
    expanded_pairs = {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if representatives[a] == representatives[b]
        or tuple(sorted([representatives[a], representatives[b]])) in pairs
    }
    assert expanded_pairs == set(expected)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(40)]
    texts = {1: " ".join(words[:7]), 2: " ".join(words[:8])}
    texts |= {3: " ".join(words[10:19]), 4: " ".join(words[10:21])}
    texts |= {5: "Ab\tcé", 6: " ab  Cé\n", 7: "ab cÉ", 8: "ab\u00a0cé", 9: "", 10: ""}
    rows_by_id = collect_by_id(near_duplicate_components(documents(spark, texts)))
    assert [rows_by_id[i].component_id for i in texts] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize("n_strays", [0, 40])
def test_large_cluster_is_merged_without_comparing_all_group_pairs(
    spark, monkeypatch, n_strays
):
    rng = random.Random(0)
    words = generate_words(0, 300)
    tile_counts = []
    texts = {
        doc_id: " ".join(apply_random_edits(words, 2, rng)) for doc_id in range(600)
    }
    # Add pairs of outliers that match each other but not the main cluster.
    texts |= {
        1000 + n: " ".join([*words, generate_text(1 + n // 2, 110 + n % 2)])
        for n in range(n_strays)
    }
    original_forest = TokenGroups.forest

    def spy_forest(groups, tiles):
        tile_counts.append(tiles.count())
        return original_forest(groups, tiles)

    monkeypatch.setattr(TokenGroups, "forest", spy_forest)
    result_df = near_duplicate_components(documents(spark, texts), group_size=6)
    assert {row.component_id for row in result_df.collect()} == {
        0,
        *range(1000, 1000 + n_strays, 2),
    }
    assert sum(tile_counts) < 100 * 99 / 2 / 4


def test_handles_edge_case_rows(spark):
    assert_components(
        near_duplicate_components(make_edge_case_documents(spark)), EDGE_CASE_TEXTS
    )


def test_handles_empty_input(spark):
    assert near_duplicate_components(documents(spark, {})).isEmpty()


def test_drop_near_duplicates_keeps_min_id_per_component(spark):
    texts = {3: generate_text(1), 2: generate_text(1) + " more", 9: generate_text(2)}
    assert set(collect_by_id(drop_near_duplicates(documents(spark, texts)))) == {2, 9}


def test_connected_components_on_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in labels.items() if node != root
    }


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    expected = run_sql(sf_dir, "documents", NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.near_duplicate_groups(spark, str(sf_dir)), expected)
