"""Compact serialization of groups of weighted token sets, and in-task comparison of two groups."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_SCHEMA = "group_id long, smallest long, union binary, members binary"
# Overlaps are summed over this many tokens at a time, to limit the size of the dense matrices.
_COLUMNS_PER_PRODUCT = 2048


class GroupMembers(NamedTuple):
    """A group's token sets, as sparse entries that index into its sorted token union."""

    ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray  # weight of each token in the union
    owners: np.ndarray  # member index of each entry
    places: np.ndarray  # token index of each entry


class SimilarityLinks(NamedTuple):
    """Similarity matrix between queries and a group's members; 0 for pairs that are not linked."""

    query_ids: np.ndarray
    member_ids: np.ndarray
    similarity: np.ndarray


def pack_group(sets: pa.Table) -> pa.Table:
    """Serialize a group into one row. Similar sets compress well, so it is cheap to shuffle."""
    entries = sets["tokens"].combine_chunks()
    sizes = sets["n_shingles"].to_numpy()
    tokens, weights = (
        entries.flatten().field(name).to_numpy() for name in ("token", "weight")
    )
    union, first_indices, token_indices = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    lengths = pc.list_value_length(entries).to_numpy()
    parts = [
        [len(sets), len(union)],
        sets["doc_id"].to_numpy(),
        sizes,
        lengths,
        weights[first_indices],
    ]
    return pa.table(
        {
            "group_id": sets["group_id"][:1],
            "smallest": [sizes.min()],
            "union": [union.tobytes()],
            "members": [
                zlib.compress(
                    np.concatenate([*parts, token_indices], dtype=np.int64), 1
                )
            ],
        }
    )


def _unpack_members(packed: bytes) -> GroupMembers:
    values = np.frombuffer(zlib.decompress(packed), np.int64)
    n_members, n_tokens = values[:2]
    split_offsets = np.cumsum([n_members, n_members, n_members, n_tokens])
    ids, sizes, lengths, weights, token_indices = np.split(values[2:], split_offsets)
    return GroupMembers(
        ids, sizes, weights, np.repeat(np.arange(n_members), lengths), token_indices
    )


def _iter_column_blocks(
    members: GroupMembers, token_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the dense member-by-token weight matrix for the given tokens, in column blocks."""
    column_by_token = np.full(len(members.weights), -1)
    column_by_token[token_indices] = np.arange(len(token_indices))
    columns = column_by_token[members.places]
    for start in range(0, len(token_indices), _COLUMNS_PER_PRODUCT):
        weights = members.weights[token_indices[start : start + _COLUMNS_PER_PRODUCT]]
        has_token = np.zeros((len(members.ids), len(weights)), bool)
        in_block = (columns >= start) & (columns < start + len(weights))
        has_token[members.owners[in_block], columns[in_block] - start] = True
        yield has_token * weights.astype(float)


def compare_groups(tile: dict, threshold_pct: int) -> SimilarityLinks | None:
    """Link a tile's ``queries`` and ``members`` by Jaccard similarity; None if all are pruned.

    A query's overlap with the group's token ``union`` is an upper bound on its overlap with any
    member. Only queries whose bound meets the threshold, given the ``smallest`` member size, are
    compared with the members.
    """
    unions = (np.frombuffer(tile[name], np.int64) for name in ("query_union", "union"))
    _, query_cols, member_cols = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    queries = _unpack_members(tile["queries"])
    shared_weights = np.bincount(
        query_cols, queries.weights[query_cols], len(queries.weights)
    )
    max_overlaps = np.bincount(
        queries.owners, shared_weights[queries.places], len(queries.ids)
    )
    min_union_sizes = queries.sizes + np.maximum(tile["smallest"] - max_overlaps, 0)
    candidates = np.flatnonzero(100 * max_overlaps >= threshold_pct * min_union_sizes)
    if not len(candidates):
        return None

    members = _unpack_members(tile["members"])
    blocks = zip(
        _iter_column_blocks(queries, query_cols),
        _iter_column_blocks(members, member_cols),
    )
    overlaps = sum(
        query_block[candidates] @ np.sign(member_block).T
        for query_block, member_block in blocks
    )
    union_sizes = queries.sizes[candidates, None] + members.sizes - overlaps
    is_link = (100 * overlaps >= threshold_pct * union_sizes) & (
        queries.ids[candidates, None] != members.ids
    )
    return SimilarityLinks(
        queries.ids[candidates], members.ids, is_link * overlaps / union_sizes
    )


def listed_links(links: SimilarityLinks) -> list[np.ndarray]:
    """Return the query id, member id and similarity of every link."""
    rows, columns = np.nonzero(links.similarity)
    return [
        links.query_ids[rows],
        links.member_ids[columns],
        links.similarity[rows, columns],
    ]


def spanning_stars(links: SimilarityLinks) -> list[np.ndarray]:
    """Reduce links to edges from each id to its smallest reachable id, preserving connectivity."""
    is_link = links.similarity > 0
    query_labels = links.query_ids
    member_labels = links.member_ids
    is_converged = False
    while not is_converged:
        neighbour_min = np.where(is_link, member_labels, query_labels[:, None]).min(
            axis=1
        )
        query_labels = np.minimum(query_labels, neighbour_min)
        new_labels = np.where(is_link, query_labels[:, None], member_labels).min(axis=0)
        member_labels, is_converged = new_labels, np.array_equal(
            new_labels, member_labels
        )
    ids = np.concatenate([links.query_ids, links.member_ids])
    roots = np.concatenate([query_labels, member_labels])
    return [ids[ids != roots], roots[ids != roots]]
