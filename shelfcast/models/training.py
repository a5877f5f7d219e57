"""Training utilities shared by both models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.splits import Block, is_train
from shelfcast.schemas import DAY_KEY
from shelfcast.session import run_concurrently

Outcome = TypeVar("Outcome")

# Task counts for large tables are multiples of this value, which most core counts divide evenly.
_TASKS_PER_SET = 24
# Add another set of tasks once the rows per task would exceed this multiple of ``task_rows``.
_MAX_TASK_GROWTH = 40


class InsufficientHistoryError(ValueError):
    """Raised when no training rows remain after excluding the holdout and the gap."""


@dataclass(frozen=True)
class TrainingSettings:
    """Model training configuration.

    ``candidates`` limits the model types compared and ``trees`` overrides the ensemble size; both
    trade accuracy for speed. ``max_bins`` is the maximum number of bins per feature. Up to
    ``parallel_fits`` fits run concurrently, because a single fit leaves the cluster idle between
    tree levels. Each training task processes about ``task_rows`` rows, or up to 40 times that for
    large tables; aim for a few tasks per core. It is configured explicitly rather than derived
    from the cluster because it affects random sampling in ensembles.
    """

    candidates: Sequence[str] | None = None
    trees: int | None = None
    cross_validate: bool = True
    seed: int = 42
    max_bins: int = 32
    parallel_fits: int = 8
    task_rows: int = 40_000
    parallel_rows: int = 10_000_000

    def choose(self, estimators: Mapping[str, Estimator]) -> dict[str, Estimator]:
        """Select the configured candidates from ``estimators``, defaulting to all of them."""
        unknown = sorted(set(self.candidates or ()) - set(estimators))
        if unknown:
            raise ValueError(
                f"Unknown candidates {unknown}; choose from {sorted(estimators)}"
            )
        return {name: estimators[name] for name in self.candidates or estimators}

    def n_tasks(self, n_rows: int) -> int:
        """Return the number of training tasks for ``n_rows`` examples.

        Each task shuffles one histogram per tree node regardless of its row count. Once there are
        enough tasks to saturate the cores, larger partitions are therefore preferred to more tasks.
        """
        n_base_tasks = math.ceil(n_rows / self.task_rows)
        n_sets = math.ceil(n_base_tasks / (_TASKS_PER_SET * _MAX_TASK_GROWTH))
        return min(n_base_tasks, n_sets * _TASKS_PER_SET)

    def is_large(self, n_rows: int) -> bool:
        """Return whether ``n_rows`` examples need at least ``_TASKS_PER_SET`` tasks."""
        return self.n_tasks(n_rows) >= _TASKS_PER_SET

    def fits_at_once(self, n_rows: int) -> int:
        """Return the number of concurrent fits that the ``parallel_rows`` budget allows (minimum 1).

        Each fit caches its own binned copy of the ``n_rows`` examples. A large fit saturates the
        cores on its own, and concurrent ones would only evict each other's cached data.
        """
        return min(self.parallel_fits, max(self.parallel_rows // n_rows, 1))


def nominal(column: Column, name: str, n_values: int) -> Column:
    """Add Spark ML metadata marking a column as categorical, with values 0 to ``n_values`` - 1."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_values}}
    return column.cast("double").alias(name, metadata=metadata)


def count_train_rows(rows: DataFrame) -> int:
    """Count the training rows, raising ``InsufficientHistoryError`` if there are none."""
    n_train = rows.filter(is_train()).count()
    if not n_train:
        raise InsufficientHistoryError(
            "There are no train rows: that takes over four weeks of history"
        )
    return n_train


def repartition_deterministically(
    rows: DataFrame, n_rows: int, settings: TrainingSettings
) -> DataFrame:
    """Repartition and sort about ``n_rows`` examples so their layout depends only on their keys."""
    return rows.repartition(settings.n_tasks(n_rows), *DAY_KEY).sortWithinPartitions(
        *DAY_KEY
    )


@contextmanager
def pinned(
    rows: DataFrame,
    n_rows: int,
    settings: TrainingSettings,
    as_examples: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[DataFrame]:
    """Persist about ``n_rows`` examples during fitting, with deterministic partitioning and order.

    Ensembles sample by partition and row position, so a seeded fit is only reproducible if the
    layout is stable, including when a lost partition is recomputed. ``as_examples`` runs after
    repartitioning, so the vectors it adds are neither shuffled nor sorted.

    The cache is disk-only. A fit reads it only to build a binned copy, which it then scans once per
    tree level, so memory is better reserved for that copy.
    """
    cached_df = as_examples(
        repartition_deterministically(rows, n_rows, settings)
    ).persist(StorageLevel.DISK_ONLY)
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def run_trials(
    examples_df: DataFrame,
    estimators: Mapping[str, Estimator],
    splits: Sequence[Block],
    evaluate: Callable[[Block, Model], Outcome],
    parallel_fits: int,
) -> dict[tuple[str, str], Outcome]:
    """Fit and evaluate each estimator on each split, keying results by estimator and split name."""

    def run_trial(name: str, split: Block) -> Outcome:
        return evaluate(
            split, estimators[name].copy().fit(examples_df.filter(split.trains_on))
        )

    # The slowest candidates are listed last; start them first to reduce total runtime.
    trials = {
        (name, split.name): partial(run_trial, name, split)
        for name in reversed(list(estimators))
        for split in splits
    }
    results = run_concurrently(
        examples_df.sparkSession, *trials.values(), limit=parallel_fits
    )
    return dict(zip(trials, results))


def with_prediction(
    rows: DataFrame, output_col: str, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``output_col`` from ``predict``, discarding any imputation of the original columns."""
    backup_cols = {f"kept_{column}": F.col(column) for column in rows.columns}
    return (
        predict(rows.withColumns(backup_cols))
        .select(*backup_cols, output_col)
        .toDF(*rows.columns, output_col)
    )
