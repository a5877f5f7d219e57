"""Data profiling for raw tables and features: nulls, distributions, correlation and leakage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import (
    NOISE,
    round_float_noise,
    null_to_zero,
    percent,
    varies,
)
from shelfcast.functions.rows import differs, stack_rows
from shelfcast.functions.text import trim_whitespace
from shelfcast.operators.features import DEMAND_LEVELS, DEMAND_TARGET, build_features
from shelfcast.operators.ordering import top_n
from shelfcast.operators.panel import build_panel
from shelfcast.schemas import DAY_KEY, ENGINEERED_FEATURES_SCHEMA, SERIES_KEY, STRING
from shelfcast.session import run_concurrently, default_settings
from shelfcast.sources.raw import Sources
from shelfcast.sources.scratch import materialize

HISTOGRAM_FEATURES = [
    *DEMAND_LEVELS,
    "rolling_std_7",
    "days_of_inventory",
    "price_change",
]
QUANTILE_FEATURES = ["corrected_demand", "rolling_std_7", "days_of_inventory"]
AUDITED_FEATURES = [
    "corrected_demand",
    "temp_c",
    "is_sparse_history",
    *DEMAND_LEVELS,
    "rolling_std_7",
    "days_of_inventory",
    "inventory_to_demand_ratio",
    "price_change",
]
# Lets two DataFrames co-partitioned by series be joined on series and date without a shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def _profile_table(df: DataFrame) -> DataFrame:
    values = {
        field.name: (
            F.nullif(field.name, F.lit("")) if field.dataType == STRING else field.name
        )
        for field in df.schema
    }
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *[F.count(value).alias(f"known_{name}") for name, value in values.items()],
        *[
            F.count_distinct(value).alias(f"distinct_{name}")
            for name, value in values.items()
        ],
    )
    column_stats = {
        name: ("n_rows", F.col("n_rows") - F.col(f"known_{name}"), f"distinct_{name}")
        for name in values
    }
    return counts.select(
        stack_rows("column_name", ["n_rows", "n_null", "n_distinct"], column_stats)
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts per column. Empty strings count as null."""
    profiles = [
        _profile_table(df).select(F.lit(name).alias("source_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def approximate_distinct_counts(
    transactions: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Estimate distinct transactions, products and customers per store and chain-wide.

    Per-store theta sketches are unioned for the chain, so the input is scanned once. A sketch is
    exact up to its size; beyond that, the default size has a standard error of 0.8%.
    """
    id_cols = {
        "n_transactions": F.col("transaction_id"),
        "n_products": trim_whitespace("product_id"),
        "n_customers": F.col("customer_id"),
    }
    sketches = [
        F.count("*").alias("n_rows"),
        *[
            F.theta_sketch_agg(ids, log2_sketch_size).alias(name)
            for name, ids in id_cols.items()
        ],
    ]
    # Add a row of empty sketches so the chain-wide row exists even when the input is empty.
    per_store = (
        transactions.groupBy(trim_whitespace("store_id").alias("store"))
        .agg(*sketches)
        .unionByName(
            transactions.filter(F.lit(False)).agg(*sketches), allowMissingColumns=True
        )
    )
    grains = stack_rows(
        "grain", ["store_id"], {"store": ["store"], "chain": [F.lit("ALL")]}
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, log2_sketch_size)).alias(name)
        for name in id_cols
    ]
    return (
        per_store.select(grains, "n_rows", *id_cols)
        .filter(F.col("store_id").isNotNull())
        .groupBy("grain", "store_id")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _unpivot_features(
    features: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``feature`` and ``value`` rows, dropping null values."""
    numeric_df = features.select(*keep, *[F.col(name).cast("double") for name in names])
    return numeric_df.unpivot(list(keep), list(names), "feature", "value").dropna(
        subset=["value"]
    )


def build_null_report(
    features: DataFrame, names: Sequence[str] = tuple(ENGINEERED_FEATURES_SCHEMA.names)
) -> DataFrame:
    """Return the null count and percentage of each named column that contains nulls."""
    counts = features.agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.isnull(name)).alias(name) for name in names],
    )
    return (
        counts.unpivot("n_rows", list(names), "feature", "n_null")
        .filter(F.col("n_null") > 0)
        .select("feature", "n_null", percent("n_null", "n_rows").alias("null_pct"))
    )


def compute_target_correlations(
    features: DataFrame, size: int = 15, leakage_threshold: float = 0.95
) -> DataFrame:
    """Return the numeric columns most correlated with the target. Near +/-1 suggests leakage."""
    names = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType) and field.name != DEMAND_TARGET
    ]
    # The built-in ``corr`` fails on a constant column in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop("value", DEMAND_TARGET),
        F.stddev_pop("value") * F.stddev_pop(DEMAND_TARGET),
    )
    correlations = (
        _unpivot_features(
            features.dropna(subset=[DEMAND_TARGET]), names, keep=[DEMAND_TARGET]
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation.alias("correlation"),
            (varies("value") & varies(DEMAND_TARGET)).alias("is_defined"),
        )
        .filter("is_defined")
    )
    abs_corr = F.abs("correlation")
    return top_n(
        correlations, [round_float_noise(abs_corr).desc(), "feature"], size
    ).select(
        "feature",
        "place",
        "n_pairs",
        "correlation",
        (abs_corr > leakage_threshold).alias("is_suspicious"),
    )


def compute_histograms(
    features: DataFrame,
    names: Sequence[str] = tuple(HISTOGRAM_FEATURES),
    n_bins: int = 50,
) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. Scans the input twice."""
    values = _unpivot_features(features, names)
    ranges = materialize(
        values.groupBy("feature").agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value")
        )
    )
    low, high = F.col("min_value"), F.col("max_value")
    # Add an epsilon so that a value exactly on a bin edge falls into the upper bin.
    position = (
        null_to_zero(F.try_divide(n_bins * (F.col("value") - low), high - low)) + NOISE
    )
    counts = (
        values.join(ranges, "feature")
        .groupBy(
            "feature",
            F.least(F.floor(position), F.lit(n_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .join(counts, ["feature", "bin"], "left")
        .select("feature", "bin", low, high, null_to_zero("n_rows").alias("n_rows"))
    )


def approximate_quantiles(
    features: DataFrame,
    names: Sequence[str] = tuple(QUANTILE_FEATURES),
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate column percentiles in one pass, with relative rank error up to 1 / ``accuracy``."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    percentile_map = F.map_from_arrays(F.array(*map(F.lit, percentiles)), "estimates")
    return (
        _unpivot_features(features, names)
        .groupBy("feature")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "feature", "n_values", F.explode(percentile_map).alias("pct", "estimate")
        )
        .select("feature", "pct", "n_values", "estimate")
    )


def audit_feature_leakage(
    sources: Sources,
    cutoff: dt.date | None,
    names: Sequence[str] = tuple(AUDITED_FEATURES),
) -> DataFrame:
    """Report which features of rows up to ``cutoff`` change when later data is added.

    The feature table is built twice, with and without the later rows. A feature that changes
    leaks future data, so backtests will overstate production performance.
    """
    within_cutoff = F.col("date").isNull() | (F.col("date") <= date_literal(cutoff))
    as_of_sources = sources._replace(
        pos_transactions=sources.pos_transactions.filter(within_cutoff),
        inventory=sources.inventory.filter(within_cutoff),
        external_factors=sources.external_factors.filter(within_cutoff),
    )

    def build_snapshot(raw: Sources, version: str) -> DataFrame:
        return build_features(build_panel(raw)).select(
            *DAY_KEY, F.struct(*names).alias(version)
        )

    spark = sources.inventory.sparkSession
    as_of_df, current_df = run_concurrently(
        spark,
        lambda: build_snapshot(as_of_sources, "then"),
        lambda: build_snapshot(sources, "now"),
    )
    changes = {name: differs(F.col("then")[name], F.col("now")[name]) for name in names}
    report = (
        as_of_df.join(current_df, [*SERIES_KEY, "date"])
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(changed).alias(name) for name, changed in changes.items()],
        )
        .unpivot("n_rows", list(names), "feature", "n_changed")
        .select(
            "feature", "n_rows", "n_changed", (F.col("n_changed") == 0).alias("is_safe")
        )
    )
    with default_settings(spark, _COPARTITIONED_JOIN_SETTINGS):
        return materialize(report)
