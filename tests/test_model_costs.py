"""Tests that training and scoring avoid unnecessary computation and memory use."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from shelfcast.models.inputs import Encodings
from shelfcast.models.splits import is_train
from shelfcast.models.training import TrainingSettings, pinned
from shelfcast.schemas import DAY_KEY
from tests.support import assert_same_rows


@pytest.fixture
def keyed_rows(spark):
    return spark.range(500).withColumns({name: F.col("id") for name in DAY_KEY})


@pytest.fixture
def vectors_built(spark, monkeypatch):
    """Return an accumulator that counts the rows assembled into feature vectors."""
    row_count = spark.sparkContext.accumulator(0)
    original_transform = VectorAssembler._transform
    count_row_udf = F.udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def counting_transform(assembler, df):
        return original_transform(assembler, df.filter(count_row_udf()))

    monkeypatch.setattr(VectorAssembler, "_transform", counting_transform)
    return row_count


def test_training_increases_partition_size_before_partition_count(keyed_rows):
    settings = TrainingSettings()
    with pinned(keyed_rows, 30_000_000, settings) as train_df:
        assert train_df.rdd.getNumPartitions() == 24
        assert_same_rows(train_df, keyed_rows)
    assert [settings.n_tasks(n) for n in (1, 300_000, 3_000_000, 40_000_000)] == [
        1,
        8,
        24,
        48,
    ]
    assert all(
        10**power / settings.n_tasks(10**power) <= 1_600_000 for power in range(12)
    )


def test_training_data_is_persisted_disk_only_and_unpersisted_on_exit(keyed_rows):
    with pinned(keyed_rows, 500, TrainingSettings()) as train_df:
        assert train_df.storageLevel.useDisk and not train_df.storageLevel.useMemory
    assert not train_df.storageLevel.useDisk
