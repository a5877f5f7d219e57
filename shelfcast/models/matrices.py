"""Helpers for transferring many numeric columns from Spark to NumPy.

Spark recomputes the size of every column in an Arrow batch after each row, so the columns are
packed into a single array to reduce that overhead.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors can unpack arrays without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_array(cols: Sequence[str]) -> Column:
    """Combine the given columns into one array of doubles. They must not contain nulls."""
    return F.array(*[F.col(name).cast("double") for name in cols])


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a batch of ``as_array`` values to a matrix with one row per original column."""
    return np.ascontiguousarray(
        pc.list_flatten(arrays).to_numpy().reshape(len(arrays), -1).T
    )
