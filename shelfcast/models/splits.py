"""Time-based splits that keep evaluation dates out of the training data.

Labels look seven rows ahead, so training ends a week before the evaluation period. Without this
gap, evaluation data would leak into the last training labels.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.operators.features import HORIZON_DAYS
from shelfcast.operators.ordering import get_latest_date
from shelfcast.schemas import BIGINT, DATE, INT, build_schema
from shelfcast.sources.scratch import create_small_dataframe

HOLDOUT_DAYS = 14
N_FOLDS = 5
HOLDOUT = "holdout"


def is_train() -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col("split_name") == "train"


def is_holdout() -> Column:
    """Return a predicate matching rows in the holdout split."""
    return F.col("split_name") == HOLDOUT


def with_split(
    df: DataFrame, label_col: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Add ``split_name``: 'train', 'gap', 'holdout', or 'unlabelled' if ``label_col`` is null.

    The holdout covers the last ``holdout_days`` of labelled data, with one cutoff for all series.
    """
    is_labelled = F.col(label_col).isNotNull()
    last_label_date = get_latest_date(df.filter(is_labelled))
    split = (
        F.when(~is_labelled, "unlabelled")
        .when(F.col("date") > date_literal(last_label_date, -holdout_days), HOLDOUT)
        .when(
            F.col("date") > date_literal(last_label_date, -holdout_days - HORIZON_DAYS),
            "gap",
        )
        .otherwise("train")
    )
    return df.withColumn("split_name", split)


def balanced_weight(train_df: DataFrame, label_col: str) -> Column:
    """Return a sample weight that gives both classes in ``train_df`` equal total weight."""
    is_positive = F.col(label_col) == 1
    n_rows, n_positive = train_df.agg(F.count("*"), F.count_if(is_positive)).first()
    class_size = F.when(is_positive, float(n_positive)).otherwise(
        float(n_rows - n_positive)
    )
    return F.try_divide(F.lit(n_rows / 2), class_size)


class Fold(NamedTuple):
    """The date boundaries and row counts of one validation fold."""

    fold: int
    train_end: dt.date | None
    valid_start: dt.date
    valid_end: dt.date
    n_train: int
    n_valid: int


def expanding_folds(df: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding-window validation folds from the training row counts per date.

    The validation windows are consecutive, contain the same number of dates, and cover the end of
    the training period. Each fold trains on all data more than a week before its window. Returns
    an empty list if there are too few dates to reserve one window for training.
    """
    row_counts = dict(df.filter(is_train()).groupBy("date").count().collect())
    dates = sorted(row_counts)
    fold_size = len(dates) // (n_folds + 1)

    def build_fold(fold: int) -> Fold:
        start = len(dates) - (n_folds + 1 - fold) * fold_size
        valid_dates = dates[start : start + fold_size]
        train_dates = [
            date for date in dates if (valid_dates[0] - date).days > HORIZON_DAYS
        ]
        n_train, n_valid = (
            sum(row_counts[date] for date in split)
            for split in (train_dates, valid_dates)
        )
        return Fold(
            fold,
            max(train_dates, default=None),
            valid_dates[0],
            valid_dates[-1],
            n_train,
            n_valid,
        )

    return [build_fold(fold) for fold in range(1, n_folds + 1)] if fold_size else []


def fold_table(df: DataFrame) -> DataFrame:
    """Return the ``expanding_folds`` of ``df`` as a DataFrame with one row per fold."""
    schema = build_schema(
        fold=INT,
        train_end=DATE,
        valid_start=DATE,
        valid_end=DATE,
        n_train=BIGINT,
        n_valid=BIGINT,
    )
    folds = [fold._asdict() for fold in expanding_folds(df)]
    return create_small_dataframe(df.sparkSession, folds, schema)


@dataclass(frozen=True, eq=False)
class Block:
    """A train/test split, defined by predicates for its training and evaluation rows."""

    name: str
    trains_on: Column
    scores: Column
    fold: int | None = None


def holdout_block() -> Block:
    """Return the split that trains on all training rows and evaluates on the holdout."""
    return Block(HOLDOUT, is_train(), is_holdout())


def fold_blocks(df: DataFrame, trainable_only: bool = True) -> list[Block]:
    """Return one split per validation fold, by default skipping folds with no training rows."""
    return [
        Block(
            f"fold_{fold.fold}",
            is_train() & (F.col("date") <= date_literal(fold.train_end)),
            is_train() & F.col("date").between(fold.valid_start, fold.valid_end),
            fold.fold,
        )
        for fold in expanding_folds(df)
        if fold.n_train or not trainable_only
    ]
