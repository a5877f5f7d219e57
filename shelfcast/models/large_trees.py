"""Histogram-based training of Spark ML decision trees for large datasets.

Spark ML stores four bytes per row per one-hot feature and scans them all at every tree level. Each
brand is a one-hot feature here, so the cost scales with rows times brands. This module instead bins
each row once, using one or two bytes per input column. At each level, Spark aggregates the
histograms of all requested trees in a single pass. Only those aggregates, bounded in size by nodes
times bins, are collected to the driver.

Binning, gains, pruning and the resulting model match Spark ML. Ties between splits go to the first
candidate, whereas Spark ML's choice depends on floating-point rounding.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.models.matrices import as_array, as_matrix
from shelfcast.models.training import (
    TrainingSettings,
    repartition_deterministically,
    pinned,
)
from shelfcast.models.tree_bins import Bins, sample_for_bin_edges, sample_fraction
from shelfcast.schemas import BIGINT, DAY_KEY, DOUBLE, INT, STRING, build_schema
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import (
    materialize,
    new_scratch_path,
    create_small_dataframe,
)

# Pickle this module by value so executors can build histograms without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 10
# Relative tolerance within which two gains are considered tied.
_TIE = 1e-10
_SAVED_NODE_SCHEMA = build_schema(
    id=INT,
    prediction=DOUBLE,
    impurity=DOUBLE,
    impurityStats=ArrayType(DOUBLE),
    rawCount=BIGINT,
    gain=DOUBLE,
    leftChild=INT,
    rightChild=INT,
    split=build_schema(
        featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
    ),
)


class Lesson(NamedTuple):
    """The label column and training row filter for one tree."""

    label: str
    trains_on: Column


class _Tree:
    """A decision tree under construction. The root is node 1; node n has children 2n and 2n+1.

    ``sums`` holds each node's sufficient statistics: row count, label sum and, for regression, the
    sum of squared labels. ``class_weights`` is set only for classification.
    """

    def __init__(
        self,
        bins: Bins,
        max_depth: int,
        min_rows: int,
        class_weights: np.ndarray | None,
    ):
        self.bins = bins
        self.least_rows = min_rows
        self.class_weights = class_weights
        self.n_sums = 3 if class_weights is None else 2
        self.starts = list(accumulate(bins.widths, initial=0))
        # A row goes right if its bin for the split feature is in [``low``, ``high``].
        self.input, self.low, self.high = np.zeros((3, 2**max_depth), np.intp)
        self.sums, self.splits, self.open = {}, {}, [1]

    def empty_histogram(self, level: int) -> np.ndarray:
        return np.zeros((self.n_sums, 2**level, self.starts[-1]))

    def count(
        self, bins: np.ndarray, labels: np.ndarray, level: int, out: np.ndarray
    ) -> None:
        """Accumulate binned rows into ``out``, the histogram for the nodes at ``level``."""
        nodes = np.ones(len(labels), np.intp)
        row_indices = np.arange(len(labels))
        for _ in range(level):
            bin_ids = bins.take(self.input[nodes] * len(row_indices) + row_indices)
            nodes = 2 * nodes + (
                (self.low[nodes] <= bin_ids) & (bin_ids <= self.high[nodes])
            )
        nodes -= 2**level
        stat_weights = [None, labels, labels * labels]
        for bin_ids, start, width in zip(bins, self.starts, self.bins.widths):
            cells = nodes * width + bin_ids
            for sums, weights in zip(out, stat_weights):
                batch_sums = np.bincount(cells, weights, 2**level * width)
                sums[:, start : start + width] += batch_sums.reshape(-1, width)

    def deepen(self, histogram: np.ndarray, level: int) -> None:
        """Apply the best split to each open node that has a valid split with positive gain."""
        nodes, self.open = self.open, []
        n_numeric = len(self.bins.thresholds)
        for node in nodes:
            by_feature = np.split(
                histogram[:, node - 2**level], self.starts[1:-1], axis=1
            )
            self.sums[node] = node_sums = by_feature[0].sum(axis=1)
            suffix_sums = [
                sums[:, ::-1].cumsum(axis=1)[:, ::-1] for sums in by_feature[:n_numeric]
            ]
            right = np.hstack([*suffix_sums, *by_feature[n_numeric:]])
            left = node_sums[:, None] - right
            is_valid = np.minimum(left[0], right[0]) >= self.least_rows
            is_valid[self.starts[:-1]] = False
            valid_splits = np.flatnonzero(is_valid)
            gains = self._gains(left[:, valid_splits], right[:, valid_splits])
            if (
                gains.max(initial=0)
                <= (_TIE * self._weight_and_mean(node_sums)[1]) ** 2
            ):
                continue
            best_split = valid_splits[np.argmax(gains >= gains.max() * (1 - _TIE))]
            self.input[node] = feature = np.searchsorted(self.starts, best_split) - 1
            self.low[node] = best_split - self.starts[feature]
            self.high[node] = (
                self.bins.widths[feature] if feature < n_numeric else self.low[node]
            )
            self.splits[node] = best_split, float(gains.max())
            self.sums[2 * node], self.sums[2 * node + 1] = np.array(
                [left[:, best_split], right[:, best_split]]
            )
            self.open += [2 * node, 2 * node + 1]

    def saved_nodes(self, node: int = 1, record_id: int = 0) -> list[dict]:
        """Serialize a subtree for Spark ML, merging sibling leaves with the same prediction."""
        sums = self.sums[node]
        weight, mean = self._weight_and_mean(sums)
        if self.class_weights is None:
            stats = sums
            prediction = mean
            impurity = sums[2] / weight - mean**2
        else:
            stats = self.class_weights * [sums[0] - sums[1], sums[1]]
            prediction = stats.argmax()
            impurity = 2 * mean * (1 - mean)
        fields = [
            record_id,
            float(prediction),
            float(impurity),
            stats.tolist(),
            int(sums[0]),
        ]

        def to_record(
            gain: float, left: int, right: int, slot: int, cuts: list[float]
        ) -> dict:
            return dict(
                zip(
                    _SAVED_NODE_SCHEMA.names,
                    [*fields, gain, left, right, (slot, cuts, -1)],
                )
            )

        if node in self.splits:
            left = self.saved_nodes(2 * node, record_id + 1)
            right = self.saved_nodes(2 * node + 1, record_id + 1 + len(left))
            if len(left + right) > 2 or left[0]["prediction"] != right[0]["prediction"]:
                best_split, gain = self.splits[node]
                split = self.bins.slots[best_split], [self.bins.cuts[best_split]]
                return [
                    to_record(gain, left[0]["id"], right[0]["id"], *split),
                    *left,
                    *right,
                ]
        return [to_record(-1.0, -1, -1, -1, [])]

    def _weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.class_weights is None:
            return sums[0], sums[1] / sums[0]
        positive_weight = self.class_weights[1] * sums[1]
        weight = self.class_weights[0] * (sums[0] - sums[1]) + positive_weight
        return weight, positive_weight / weight

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the reduction in variance or Gini impurity (twice a binary label's variance)."""
        (left_weight, left_mean), (right_weight, right_mean) = map(
            self._weight_and_mean, (left, right)
        )
        reduction = (
            left_weight
            * right_weight
            * ((left_mean - right_mean) / (left_weight + right_weight)) ** 2
        )
        return reduction if self.class_weights is None else 2 * reduction


def is_large_tree(
    estimator: Estimator | None, n_rows: int, settings: TrainingSettings
) -> bool:
    """Return whether this is a single tree with enough rows to justify ``grow_trees`` overhead."""
    is_tree = isinstance(estimator, (DecisionTreeRegressor, DecisionTreeClassifier))
    return is_tree and settings.is_large(n_rows)


def _build_binned_blocks(
    examples_df: DataFrame, trees: Sequence[_Tree], labels: Sequence[str]
) -> DataFrame:
    """Bin and compress each tree's training data in blocks of about 100,000 rows."""
    all_bins = [tree.bins for tree in trees]
    feature_cols = [*all_bins[0].thresholds, *all_bins[0].levels]

    def bin_and_compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(block)
            for tree_id, (bins, label) in enumerate(zip(all_bins, labels)):
                tree_rows = table.filter(table[f"trains_{tree_id}"])
                if len(tree_rows):
                    features = as_matrix(tree_rows["inputs"])
                    arrays = bins.apply(features), tree_rows[label].to_numpy().astype(
                        float
                    )
                    compressed = [
                        [pa.compress(arr.tobytes(), "zstd", asbytes=True)]
                        for arr in arrays
                    ]
                    output_cols = ["tree", "n_rows", "bins", "labels"]
                    yield pa.record_batch(
                        [[tree_id], [len(tree_rows)], *compressed], output_cols
                    )

    examples_df = examples_df.withColumn("inputs", as_array(feature_cols)).drop(
        *feature_cols
    )
    return examples_df.mapInArrow(
        bin_and_compress, "tree long, n_rows long, bins binary, labels binary"
    )


def _decompress_array(compressed: bytes, dtype: np.dtype, size: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, size * dtype.itemsize, "zstd"), dtype
    )


def _grow_level(blocks_df: DataFrame, trees: Sequence[_Tree], level: int) -> None:
    """Aggregate the histograms at ``level`` for all trees and split their open nodes."""
    sum_cols = [f"sum_{power}" for power in range(trees[0].n_sums)]
    output_cols = ["tree", "cell", *sum_cols]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = [tree.empty_histogram(level) for tree in trees]
        for block in (block for batch in batches for block in batch.to_pylist()):
            tree, n_rows = trees[block["tree"]], block["n_rows"]
            bins = _decompress_array(
                block["bins"], tree.bins.dtype, n_rows * len(tree.bins.widths)
            )
            labels = _decompress_array(block["labels"], np.dtype(float), n_rows)
            tree.count(
                bins.reshape(-1, n_rows), labels, level, histograms[block["tree"]]
            )
        for tree_id, histogram in enumerate(histograms):
            cells = np.flatnonzero(histogram[0])
            cell_sums = [sums.take(cells) for sums in histogram]
            yield pa.record_batch(
                [np.full(len(cells), tree_id), cells, *cell_sums], output_cols
            )

    schema = build_schema(tree=BIGINT, cell=BIGINT, **dict.fromkeys(sum_cols, DOUBLE))
    aggregated = (
        blocks_df.mapInArrow(build_histograms, schema)
        .groupBy("tree", "cell")
        .sum(*sum_cols)
        .toArrow()
    )
    tree_ids, cells, *totals = (column.to_numpy() for column in aggregated.columns)
    for tree_id, tree in enumerate(trees):
        histogram, tree_mask = tree.empty_histogram(level), tree_ids == tree_id
        for sums, total in zip(histogram, totals):
            sums.put(cells[tree_mask], total[tree_mask])
        tree.deepen(histogram, level)


def _as_model(
    spark: SparkSession, estimator: Estimator, tree: _Tree, n_inputs: int
) -> Model:
    """Convert a tree to a Spark ML model via disk, since Spark ML can only import saved trees."""
    is_regression = tree.class_weights is None
    model_cls = (
        DecisionTreeRegressionModel
        if is_regression
        else DecisionTreeClassificationModel
    )
    metadata = {
        "class": f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "defaultParamMap": {},
        "numFeatures": n_inputs,
        **({} if is_regression else {"numClasses": 2}),
    }
    path = new_scratch_path(spark)
    metadata_df = create_small_dataframe(
        spark, [{"value": json.dumps(metadata)}], build_schema(value=STRING)
    )
    metadata_df.coalesce(1).write.text(f"{path}/metadata")
    create_small_dataframe(spark, tree.saved_nodes(), _SAVED_NODE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/data")
    return model_cls.load(path)


def _sample_binning_keys(
    keys_df: DataFrame,
    n_rows: int,
    fractions: Mapping[str, float],
    estimator: Estimator,
    settings: TrainingSettings,
) -> DataFrame:
    """Sample the row keys used to compute each tree's bin edges, tagged with a ``tree`` index.

    ``fractions`` maps each tree's boolean filter column to its sampling fraction.
    """
    if len(fractions) > 1:
        partition_ctx = pinned(keys_df, n_rows, settings)
    else:
        partition_ctx = nullcontext(
            repartition_deterministically(keys_df, n_rows, settings)
        )
    with partition_ctx as partitioned_df:
        sample_dfs = [
            sample_for_bin_edges(
                partitioned_df.filter(name).drop(*fractions),
                fraction,
                estimator.getSeed(),
            )
            for name, fraction in fractions.items()
        ]
        tagged_dfs = [
            df.withColumn("tree", F.lit(tree_id))
            for tree_id, df in enumerate(sample_dfs)
        ]
        return materialize(reduce(DataFrame.union, tagged_dfs).hint("rebalance"))


def grow_trees(
    estimator: Estimator,
    specs: Sequence[Lesson],
    train_df: DataFrame,
    features_df: DataFrame,
    numeric_cols: Sequence[str],
    one_hot_sizes: Mapping[str, int],
    settings: TrainingSettings,
) -> list[Model]:
    """Fit one decision tree per spec. Classifiers use balanced class weights.

    ``train_df`` holds the training keys and labels; ``features_df`` holds the same rows with their
    features. The models expect vectors of ``numeric_cols`` followed by a one-hot encoding of each
    column in ``one_hot_sizes``. Those columns hold the active index, or a negative value for none.
    """
    spark = train_df.sparkSession
    feature_cols = [*numeric_cols, *one_hot_sizes]
    labels = [spec.label for spec in specs]
    train_filters = {
        f"trains_{tree_id}": spec.trains_on for tree_id, spec in enumerate(specs)
    }
    label_cols = sorted(set(labels))

    train_df = train_df.withColumns(train_filters)
    masked_labels = [
        F.when(F.col(name), F.col(label)) for name, label in zip(train_filters, labels)
    ]
    count_exprs = [F.array(F.count(y), F.count_if(y == 1)) for y in masked_labels]
    n_train, *counts = train_df.agg(F.count("*"), *count_exprs).first()
    fractions = [
        sample_fraction(n_rows, estimator.getMaxBins()) for n_rows, _ in counts
    ]
    # Only classifiers need the labels here, to weight the sampled rows.
    is_classifier = isinstance(estimator, DecisionTreeClassifier)
    keys_df = train_df.select(
        *DAY_KEY, *train_filters, *(label_cols if is_classifier else [])
    )
    sample_keys_df = _sample_binning_keys(
        keys_df, n_train, dict(zip(train_filters, fractions)), estimator, settings
    )
    # Spark pushes the semi-join below the lookup joins, so they only process sampled rows.
    sample_features_df = features_df.select(*DAY_KEY, *feature_cols).join(
        sample_keys_df, DAY_KEY, "left_semi"
    )
    samples = sample_features_df.join(sample_keys_df, DAY_KEY).toArrow()

    trees, max_depth = [], estimator.getMaxDepth()
    for tree_id, (label, (n_rows, n_positive), fraction) in enumerate(
        zip(labels, counts, fractions)
    ):
        sample = samples.filter(samples["tree"].to_numpy() == tree_id)
        class_weights = None
        weights = np.ones(len(sample))
        total_weight = n_rows
        if is_classifier:
            class_sizes = np.array([n_rows - n_positive, n_positive])
            class_weights = n_rows / 2 / class_sizes.clip(1)
            weights = class_weights[sample[label].to_numpy()]
            total_weight = class_weights @ class_sizes
        n_bins = min(estimator.getMaxBins(), n_rows)
        bins = Bins.learn(
            sample,
            numeric_cols,
            one_hot_sizes,
            weights,
            fraction * total_weight,
            n_bins,
        )
        trees.append(
            _Tree(bins, max_depth, estimator.getMinInstancesPerNode(), class_weights)
        )

    examples_df = features_df.withColumns(train_filters).select(
        *train_filters, *label_cols, *feature_cols
    )
    blocks_df = _build_binned_blocks(examples_df, trees, labels).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        n_tasks = settings.n_tasks(
            blocks_df.agg(F.sum("n_rows")).first()[0] // len(trees)
        )
        for level in range(max_depth):
            if any(tree.open for tree in trees):
                _grow_level(blocks_df.coalesce(n_tasks), trees, level)
    finally:
        blocks_df.unpersist()
    n_inputs = len(numeric_cols) + sum(one_hot_sizes.values())
    return run_concurrently(
        spark, *[partial(_as_model, spark, estimator, t, n_inputs) for t in trees]
    )
