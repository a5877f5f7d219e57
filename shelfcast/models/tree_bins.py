"""Feature binning for decision trees, using the same bin edges as Spark ML.

Numeric features are binned by threshold. The one-hot indicators of a categorical feature share a
single column with one bin per level, so row width does not grow with the number of brands.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors can bin features without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_SAMPLE_ROWS = 10_000


def sample_fraction(n_rows: int, max_bins: int) -> float:
    """Return the fraction of rows to sample for bin edges. Histograms still use all rows."""
    return min(max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows, 1.0)


def sample_for_bin_edges(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows Spark ML would use for bin edges, given the same partitioning and order."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into bins of roughly equal weight.

    Any part of ``total_weight`` not covered by nonzero values is assigned to zero.
    """
    is_nonzero = values != 0
    values = values[is_nonzero]
    weights = weights[is_nonzero]
    zero_weight = total_weight - weights.sum()
    if zero_weight > 100 * sys.float_info.epsilon * len(values):
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    thresholds = []
    target = stride = total_weight / n_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


@dataclass(frozen=True)
class Bins:
    """Bin thresholds for numeric features and binned levels for categorical features.

    Bins also have a global index across all features. Every bin except a feature's first is a
    candidate split, with its feature vector index in ``slots`` and its threshold in ``cuts``.
    Numeric bins split at their lower edge; categorical bins split one-vs-rest.
    """

    thresholds: dict[str, np.ndarray]
    levels: dict[str, np.ndarray]
    slots: list[int]
    cuts: list[float]

    @classmethod
    def learn(
        cls,
        sample: pa.Table,
        numeric_cols: Sequence[str],
        one_hot_sizes: Mapping[str, int],
        weights: np.ndarray,
        total_weight: float,
        n_bins: int,
    ) -> Bins:
        """Fit bins to a sample whose ``weights`` have an expected sum of ``total_weight``."""
        thresholds, levels, slots, cuts = {}, {}, [], []
        for slot, name in enumerate(numeric_cols):
            thresholds[name] = _compute_thresholds(
                sample[name].to_numpy(), weights, total_weight, n_bins
            )
            slots += [-1, *[slot] * len(thresholds[name])]
            cuts += [0.0, *thresholds[name].tolist()]
        slot_offset = len(numeric_cols)
        for name, size in one_hot_sizes.items():
            observed_codes = np.unique(sample[name].to_numpy())
            levels[name] = observed_codes[observed_codes >= 0]
            slots += [-1, *(slot_offset + levels[name]).tolist()]
            cuts += [0.0, *[0.5] * len(levels[name])]
            slot_offset += size
        return cls(thresholds, levels, slots, cuts)

    @property
    def widths(self) -> list[int]:
        """The number of bins per feature."""
        return [
            len(edges) + 1
            for edges in (*self.thresholds.values(), *self.levels.values())
        ]

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold any bin index."""
        return np.min_scalar_type(max(self.widths))

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index for each feature and row. Unseen levels map to bin 0."""
        bins = [
            cuts.searchsorted(values)
            for cuts, values in zip(self.thresholds.values(), features)
        ]
        for levels, values in zip(self.levels.values(), features[len(bins) :]):
            bins.append(np.isin(values, levels) * (levels.searchsorted(values) + 1))
        return np.array(bins, self.dtype)
