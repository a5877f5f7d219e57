"""Plan sequence packing from a histogram of piece lengths.

Enumerate all patterns of up to three lengths that fill a sequence, then use non-negative least
squares (NNLS) to find the repeat counts that best match the histogram (Krell et al., "Efficient
sequence packing without cross-contamination", 2021). Round the counts and allocate pieces that
fill each sequence exactly. Pack the remaining pieces with best-fit decreasing.

The problem size depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of length buckets in the NNLS fit, which gives about 22,000 patterns.
LENGTH_CLASSES = 512


class PackingLayout(NamedTuple):
    """A layout of (length, copies) entries for ``repeats`` sequences, with ``room`` tokens free."""

    room: int
    entries: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_exact_patterns(total: int) -> np.ndarray:
    """Return all non-increasing triples that sum to ``total``, where 0 means no piece."""
    middle, smallest = np.tril_indices(total // 2 + 1)
    patterns = np.stack([total - middle - smallest, middle, smallest], axis=1)
    return patterns[patterns[:, 0] >= middle]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative pattern repeat counts that best approximate ``histogram``.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are buckets,
    which keeps rounding error small. Their inverse Gram matrix is updated incrementally.
    """
    n_buckets = len(histogram)
    rhs = histogram[patterns].sum(axis=1)
    active = np.empty(0, np.int64)
    coeffs = np.empty(0)
    gram_inv = np.empty((0, 0))
    for _ in range(4 * n_buckets):
        residual = histogram - np.bincount(
            patterns[active].ravel(), coeffs.repeat(3), n_buckets
        )
        residual[0] = 0
        neg_gradient = sum(residual.take(buckets) for buckets in patterns.T)
        entering = neg_gradient.argmax()
        bucket_counts = np.bincount(patterns[entering], minlength=n_buckets)
        bucket_counts[0] = 0
        gram_column = bucket_counts[patterns[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = bucket_counts @ bucket_counts - gram_column @ direction[:-1]
        if neg_gradient[entering] <= 1e-7 * histogram.max() or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction / schur_complement, direction
        )
        active = np.append(active, entering)
        coeffs = np.append(coeffs, 0)

        # Step toward the unconstrained optimum, each time dropping the first pattern to reach zero.
        while (optimum := gram_inv @ rhs[active]).min() < 0:
            infeasible = np.flatnonzero(optimum < 0)
            step_sizes = coeffs[infeasible] / (coeffs[infeasible] - optimum[infeasible])
            leaving = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != leaving
            gram_inv -= np.outer(
                gram_inv[leaving] / gram_inv[leaving, leaving], gram_inv[leaving]
            )
            coeffs += step_sizes.min() * (optimum - coeffs)
            active = active[keep_mask]
            coeffs = coeffs[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        coeffs = optimum
    return np.bincount(active, coeffs, len(patterns))


def _allocate_pattern(
    candidate_lengths: list[np.ndarray],
    repeats: int,
    piece_counts: np.ndarray,
    capacity: int,
) -> Iterator[PackingLayout]:
    """Fill up to ``repeats`` sequences exactly, with one length from each of ``candidate_lengths``.

    The combination that can fill the most sequences is allocated first. Each layout exhausts a
    length or the repeat count, so the layout count is bounded by the number of lengths and patterns.
    """
    combinations = np.stack(
        [grid.ravel() for grid in np.meshgrid(*candidate_lengths[:-1])]
    )
    combinations = np.vstack([combinations, capacity - combinations.sum(axis=0)])
    combinations = combinations[:, np.isin(combinations[-1], candidate_lengths[-1])]
    copies = (combinations == combinations[:, None]).sum(axis=0)
    while (
        repeats
        and (max_repeats := (piece_counts[combinations] // copies).min(axis=0)).any()
    ):
        lengths = combinations[:, max_repeats.argmax()]
        n_allocated = min(int(max_repeats.max()), repeats)
        np.subtract.at(piece_counts, lengths, n_allocated)
        repeats -= n_allocated
        yield PackingLayout(0, tuple(Counter(lengths.tolist()).items()), n_allocated)


def _pattern_layouts(
    piece_counts: np.ndarray, capacity: int
) -> Iterator[PackingLayout]:
    """Allocate available pieces to the fitted patterns, decrementing ``piece_counts`` in place."""
    n_buckets = min(capacity, LENGTH_CLASSES)
    length_to_bucket = np.rint(np.arange(capacity + 1) * n_buckets / capacity).astype(
        np.int64
    )
    bucket_lengths = [
        np.flatnonzero(length_to_bucket == bucket) for bucket in range(n_buckets + 1)
    ]
    # Exclude the shortest pieces, which fit anywhere, and the longest, which need no pairing.
    histogram = np.bincount(length_to_bucket, piece_counts)
    histogram[[0, n_buckets]] = 0
    patterns = enumerate_exact_patterns(n_buckets)
    repeats = np.rint(fit_repeats(patterns, histogram)).astype(np.int64)
    selected = zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist())
    for pattern, count in sorted(selected, reverse=True):
        candidate_lengths = [bucket_lengths[bucket] for bucket in pattern if bucket]
        yield from _allocate_pattern(candidate_lengths, count, piece_counts, capacity)


def _fit_residuals(
    layouts: list[PackingLayout], piece_counts: np.ndarray, capacity: int
) -> None:
    """Add the remaining pieces to the sorted ``layouts`` in place, using best-fit decreasing."""
    for length in range(capacity, 0, -1):
        remaining = int(piece_counts[length])
        while remaining:
            best_fit = bisect_left(layouts, (length,))
            has_fit = best_fit < len(layouts)
            free_space, entries, available = (
                layouts.pop(best_fit) if has_fit else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            used = min(available, remaining // copies)
            insort(
                layouts,
                PackingLayout(
                    free_space - copies * length, (*entries, (length, copies)), used
                ),
            )
            if has_fit and used < available:
                insort(layouts, PackingLayout(free_space, entries, available - used))
            remaining -= used * copies


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that hold exactly ``histogram[length]`` pieces of each length."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"The length of a piece must be from 1 to {capacity}")
    piece_counts = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)]
    )
    layouts = sorted(_pattern_layouts(piece_counts, capacity))
    _fit_residuals(layouts, piece_counts, capacity)
    return layouts
