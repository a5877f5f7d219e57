"""Beta distribution quantiles using only built-in Spark functions.

Spark has no incomplete beta function, so the density is integrated numerically. In log-odds space
it is unimodal and has no singularities for any shape parameters. The integration grid is fine near
the mode and coarser towards the tails, which are very long when a shape parameter is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N_GRID_CELLS = 192
# The probability mass beyond this many standard deviations plus decay lengths is negligible.
_DEVIATIONS, _DECAYS = 5, 10


def _log_sigmoid(log_odds: Column) -> Column:
    return F.least(log_odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(log_odds)))


def _quantile_grid_position(masses: Column, probability: float) -> Column:
    """Return the fractional grid position where the normalised CDF reaches ``probability``."""

    def accumulate(acc: Column, mass: Column) -> Column:
        remaining = acc["left"]
        fraction = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= mass, 1.0)
            .otherwise(remaining / mass)
        )
        return F.struct(
            (remaining - mass).alias("left"), (acc["cells"] + fraction).alias("cells")
        )

    target_mass = probability * F.aggregate(
        masses, F.lit(0.0), lambda acc, mass: acc + mass
    )
    initial_state = F.struct(target_mass.alias("left"), F.lit(0.0).alias("cells"))
    return F.aggregate(masses, initial_state, accumulate, lambda acc: acc["cells"])


def with_beta_quantile(
    df: DataFrame, output_col: str, alpha: Column, beta: Column, probability: float
) -> DataFrame:
    """Add the ``probability`` quantile of Beta(``alpha``, ``beta``) as ``output_col``.

    Both shape parameters must be positive. The result is accurate to about 0.001 in probability.
    """
    a, b, mode, scale, grid_start, step = map(
        F.col, ("a", "b", "peak", "width", "lowest", "step")
    )
    stddev = F.sqrt(1 / a + 1 / b)

    def tail_extent(decay_rate: Column) -> Column:
        return F.asinh((_DEVIATIONS * stddev + _DECAYS / decay_rate) / scale)

    def to_log_odds(grid_position: Column) -> Column:
        return mode + scale * F.sinh(grid_start + grid_position * step)

    def cell_mass(x: Column) -> Column:
        log_ratio_a = _log_sigmoid(x) - F.col("log_mean")
        log_ratio_b = _log_sigmoid(-x) - F.col("log_rest")
        return F.exp(a * log_ratio_a + b * log_ratio_b) * F.hypot(scale, x - mode)

    midpoints = F.transform(
        F.sequence(F.lit(1), F.lit(_N_GRID_CELLS)), lambda i: to_log_odds(i - 0.5)
    )
    grid_df = (
        df.select(F.struct("*").alias("row"), alpha.alias("a"), beta.alias("b"))
        .withColumns({"peak": F.log(a / b), "width": F.least(stddev, F.lit(2.0))})
        .withColumns({"log_mean": _log_sigmoid(mode), "log_rest": _log_sigmoid(-mode)})
        .withColumns(
            {
                "lowest": -tail_extent(a),
                "step": (tail_extent(a) + tail_extent(b)) / _N_GRID_CELLS,
            }
        )
        .withColumn("masses", F.transform(midpoints, cell_mass))
    )
    quantile = 1 / (
        1 + F.exp(-to_log_odds(_quantile_grid_position(F.col("masses"), probability)))
    )
    return grid_df.select("row.*", quantile.alias(output_col))
