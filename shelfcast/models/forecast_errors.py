"""Error metrics for 7-day forecasts: overall, by segment, over time and as a distribution.

The functions take rows with the target and a forecast in ``predicted_demand``, whether that comes
from a trained model or from ``with_baseline_forecast``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero, varies, zero_if_noise
from shelfcast.functions.rows import stack_rows
from shelfcast.models.splits import Block
from shelfcast.operators.features import DEMAND_TARGET, HORIZON_DAYS
from shelfcast.operators.profiling import compute_histograms

FORECAST = "predicted_demand"
MIN_SEGMENT_ROWS = 10
ALL = "ALL"


def baseline_forecast() -> Column:
    """Return the naive baseline every model must beat: last week's daily mean times the horizon."""
    return HORIZON_DAYS * null_to_zero("rolling_mean_7")


def with_baseline_forecast(df: DataFrame) -> DataFrame:
    """Add the naive forecast as ``predicted_demand``."""
    return df.withColumn(FORECAST, baseline_forecast())


def _residual() -> Column:
    return zero_if_noise(F.col(DEMAND_TARGET) - F.col(FORECAST))


def _metric_aggregates() -> dict[str, Column]:
    actual = F.col(DEMAND_TARGET)
    abs_error = F.abs(_residual())
    return {
        "n_rows": F.count("*"),
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(F.avg(abs_error * abs_error)),
        "mape": F.avg(F.try_divide(abs_error, actual)),
        "wape": F.try_divide(F.sum(abs_error), F.sum(actual)),
        "r2": F.when(
            varies(actual),
            1 - F.try_divide(F.avg(abs_error * abs_error), F.var_pop(actual)),
        ),
    }


def error_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, MAE, RMSE, MAPE (over non-zero targets), WAPE and R2 per group."""
    return scored.groupBy(*by).agg(
        *[metric.alias(name) for name, metric in _metric_aggregates().items()]
    )


def errors_by_block(scored: DataFrame, blocks: Sequence[Block]) -> DataFrame:
    """Compute ``error_metrics`` for each of several disjoint blocks in a single pass."""
    block_name = F.coalesce(*[F.when(block.scores, block.name) for block in blocks])
    return error_metrics(
        scored.withColumn("block", block_name).dropna(subset=["block"]), ["block"]
    )


def errors_by_segment(
    scored: DataFrame, dimensions: Sequence[str] = ("abc_class", "store_type")
) -> DataFrame:
    """Compute ``error_metrics`` per dimension value with at least ``MIN_SEGMENT_ROWS`` rows."""
    segments = scored.unpivot(
        [DEMAND_TARGET, FORECAST], list(dimensions), "dimension", "segment"
    )
    metrics = error_metrics(
        segments.dropna(subset=["segment"]), ["dimension", "segment"]
    )
    return metrics.filter(F.col("n_rows") >= MIN_SEGMENT_ROWS)


def _errors_per_segment(
    scored: DataFrame, segments: Mapping[str, Column | str], by: Sequence[str]
) -> DataFrame:
    """Aggregate totals and errors of labelled rows per ``dimension``, ``segment`` and ``by``."""
    totals = {
        "n_rows": F.count("*"),
        "actual_total": F.sum(DEMAND_TARGET),
        "forecast_total": F.sum(FORECAST),
    }
    baseline_mae = F.avg(
        F.abs(zero_if_noise(F.col(DEMAND_TARGET) - baseline_forecast()))
    )
    metrics = totals | _metric_aggregates() | {"baseline_mae": baseline_mae}
    stacked_segments = stack_rows(
        "dimension", ["segment"], {n: [s] for n, s in segments.items()}
    )
    return (
        scored.dropna(subset=[DEMAND_TARGET])
        .select("*", stacked_segments)
        .dropna(subset=["segment"])
        .groupBy("dimension", "segment", *by)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def _hierarchy_levels() -> dict[str, Column | str]:
    return {"chain": F.lit(ALL), "category": "category", "store": "store_id"}


def errors_over_time(scored: DataFrame) -> DataFrame:
    """Compare actual and forecast demand per forecast date at chain, category and store level."""
    return _errors_per_segment(scored, _hierarchy_levels(), ["date"]).select(
        "date",
        "dimension",
        "segment",
        "n_rows",
        "actual_total",
        "forecast_total",
        "mae",
        "wape",
    )


def daily_error_report(scored: DataFrame) -> DataFrame:
    """Report all error metrics and the baseline MAE per split and ``errors_over_time`` group."""
    errors = _errors_per_segment(scored, _hierarchy_levels(), ["date", "split_name"])
    return errors.select(F.col("date").cast("string").alias("period"), "*").drop("date")


def segment_error_report(scored: DataFrame) -> DataFrame:
    """Report the ``daily_error_report`` metrics over all days by chain, ABC class and store type.

    Apart from the chain, segments with fewer than ``MIN_SEGMENT_ROWS`` rows are dropped.
    """
    segments = {
        "chain": F.lit(ALL),
        "abc_class": "abc_class",
        "store_type": "store_type",
    }
    is_reportable = (F.col("n_rows") >= MIN_SEGMENT_ROWS) | (
        F.col("dimension") == "chain"
    )
    errors = _errors_per_segment(scored, segments, ["split_name"]).filter(is_reportable)
    return errors.select(F.lit(ALL).alias("period"), "*")


def residual_histogram(scored: DataFrame) -> DataFrame:
    """Compute a 50-bin histogram of target minus forecast, with its min, max, mean and stddev."""
    residuals = scored.select(_residual().alias("residual"))
    return compute_histograms(residuals, ["residual"]).select(
        "bin",
        "n_rows",
        F.col("min_value").alias("min_residual"),
        F.col("max_value").alias("max_residual"),
        residuals.agg(F.avg("residual")).scalar().alias("mean_residual"),
        residuals.agg(F.stddev_pop("residual")).scalar().alias("std_residual"),
    )
