"""Hypothesis tests on daily units sold, computed over the full panel.

Units sold are low-cardinality integers, so ``compute_sales_frequencies`` aggregates the panel
once into a frequency table per group. Exact ranks, medians and moments are derived from those
frequencies, without sampling or sorting the panel. Most tests take the output of
``build_comparison_groups``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.distributions import (
    chi_square_tail,
    f_tail,
    normal_tail,
    p_value,
    t_tails,
)
from shelfcast.functions.numeric import (
    clip_lower,
    null_to_zero,
    percent_change,
    total,
    varies,
)
from shelfcast.functions.rows import stack_rows
from shelfcast.operators.ordering import median_from_frequencies, with_running_totals
from shelfcast.schemas import PANEL_SCHEMA, STRING, build_schema
from shelfcast.sources.scratch import materialize, create_small_dataframe

SIGNIFICANCE_LEVEL = 0.05
FACTORS = ("promotion_flag", "store_type", "stockout_flag")
_DIMENSIONS = ("promotion_flag", "store_type")
_GROUP_KEY = ["dimension", "group_value"]
_PROMOTION_GROUPS = {"promo": 1, "base": 0}


def compute_sales_frequencies(
    daily_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Count panel rows (``n_rows``) by factor levels and units sold (``value``)."""
    value = F.col("quantity_sold").alias("value")
    return materialize(
        daily_df.groupBy(*factors, value).agg(F.count("*").alias("n_rows"))
    )


def build_comparison_groups(frequencies: DataFrame) -> DataFrame:
    """Aggregate frequencies by ``dimension`` and ``group_value``, adding ranks and medians.

    Each ``value`` gets its ``rank`` within the dimension and its group's ``median``. A single
    running total yields both, because each dimension's rows are also counted as a pooled group.
    Ties get their average rank. Ranks are centered on 0 to avoid subtracting very large
    numbers later.
    """
    dimensions = [name for name in _DIMENSIONS if name in frequencies.columns]
    levels = {name: [F.col(name).cast("string")] for name in dimensions}
    counts = (
        frequencies.select(
            stack_rows("dimension", ["group_value"], levels), "value", "n_rows"
        )
        .filter(F.col("group_value").isNotNull())
        .withColumn("is_pooled", F.explode(F.lit([False, True])))
        .withColumn(
            "group_value",
            F.when(F.col("is_pooled"), "").otherwise(F.col("group_value")),
        )
        .groupBy("is_pooled", *_GROUP_KEY, "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    running_totals = with_running_totals(
        counts, ["value"], ["n_rows"], ["is_pooled", *_GROUP_KEY]
    )
    running_totals = materialize(running_totals)
    rank = F.col("running_n_rows") - (F.col("n_rows") + F.col("total_n_rows")) / 2
    ranks = running_totals.filter("is_pooled").select(
        "dimension", "value", rank.alias("rank")
    )
    group_counts = running_totals.filter(~F.col("is_pooled"))
    medians = group_counts.groupBy(*_GROUP_KEY).agg(
        median_from_frequencies("value").alias("median")
    )
    values = group_counts.select(*_GROUP_KEY, "value", "n_rows")
    return materialize(
        values.join(ranks, ["dimension", "value"]).join(medians, _GROUP_KEY)
    )


def _select_dimension(groups: DataFrame, factor: str) -> DataFrame:
    """Filter the comparison groups to one dimension and restore its column name and type."""
    level = F.col("group_value").try_cast(PANEL_SCHEMA[factor].dataType)
    return groups.filter(F.col("dimension") == factor).withColumn(factor, level)


def _compute_moments(frequencies: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``n_rows``, ``mean`` and sums of deviations to the powers 2 to 4."""
    weight = F.col("n_rows")
    mean = F.when(varies("value"), F.sum(weight * F.col("value")) / F.sum(weight))
    # Use a constant group's value as its mean, so that its deviations are exactly 0.
    means = frequencies.groupBy(*group_cols).agg(
        F.coalesce(mean, F.min("value")).alias("mean")
    )
    deviation = F.col("value") - F.col("mean")
    return (
        frequencies.join(means, list(group_cols))
        .groupBy(*group_cols, "mean")
        .agg(
            F.sum(weight).alias("n_rows"),
            F.sum(weight * deviation**2).alias("squares"),
            F.sum(weight * deviation**3).alias("cubes"),
            F.sum(weight * deviation**4).alias("fourths"),
        )
    )


def _compute_rank_sums(groups: DataFrame, factor: str) -> DataFrame:
    """Compute ``n_rows``, ``rank_sum`` and ``rank_squares`` per factor level.

    The squared ranks include the standard tie correction: they sum to (n^3 - n - T) / 12.
    """
    return (
        _select_dimension(groups, factor)
        .groupBy(factor)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") * F.col("rank")).alias("rank_sum"),
            F.sum(F.col("n_rows") * F.col("rank") ** 2).alias("rank_squares"),
        )
    )


def _pivot_by_promotion(**measures: Column) -> list[Column]:
    """Build aggregates that pivot each measure into <measure>_promo and <measure>_base."""
    return [
        F.max(F.when(F.col("promotion_flag") == level, measure)).alias(
            f"{name}_{group}"
        )
        for name, measure in measures.items()
        for group, level in _PROMOTION_GROUPS.items()
    ]


def group_summary(groups: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev and median of units sold, by promotion and by store type."""
    return _compute_moments(groups, [*_GROUP_KEY, "median"]).select(
        *_GROUP_KEY,
        "n_rows",
        F.col("mean").alias("mean_sold"),
        F.sqrt(F.try_divide("squares", F.col("n_rows") - 1)).alias("std_sold"),
        F.col("median").alias("median_sold"),
    )


def normality_check(groups: DataFrame) -> DataFrame:
    """Run the Jarque-Bera normality test on units sold, on and off promotion."""
    n = F.col("n_rows")
    variance = F.col("squares") / n
    statistic = n / 6 * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    return (
        _compute_moments(
            _select_dimension(groups, "promotion_flag"), ["promotion_flag"]
        )
        .select(
            "promotion_flag",
            n,
            F.try_divide(F.col("cubes") / n, variance**1.5).alias("skewness"),
            (F.try_divide(F.col("fourths") / n, variance**2) - 3).alias(
                "excess_kurtosis"
            ),
        )
        .withColumn("jarque_bera", statistic)
        .withColumn("p_value", p_value(chi_square_tail, "jarque_bera", F.lit(2)))
        .withColumn("is_normal", F.col("p_value") >= SIGNIFICANCE_LEVEL)
    )


def mann_whitney(groups: DataFrame) -> DataFrame:
    """Run a one-sided U test for higher sales on promotion, with tie and continuity corrections."""
    n_promo = F.col("n_promo")
    n_base = F.col("n_base")
    n = n_promo + n_base
    n_pairs = n_promo.cast("double") * n_base
    centered_u = F.col("rank_sum_promo")
    variance = F.try_divide(n_pairs * F.col("rank_squares"), n.cast("double") * (n - 1))
    return (
        _compute_rank_sums(groups, "promotion_flag")
        .agg(
            *_pivot_by_promotion(n=F.col("n_rows"), rank_sum=F.col("rank_sum")),
            F.sum("rank_squares").alias("rank_squares"),
        )
        .fillna(0)
        .select(
            n_promo,
            n_base,
            (n_pairs / 2 + centered_u).alias("u_statistic"),
            F.try_divide(centered_u - 0.5, F.sqrt(variance)).alias("z_score"),
        )
        .withColumn("p_value", p_value(normal_tail, "z_score"))
    )


def welch_test(groups: DataFrame) -> DataFrame:
    """Run Welch's two-sided t-test on mean units sold on and off promotion, and report the lift."""
    n = F.col("n_rows")
    mean_promo = F.col("mean_promo")
    mean_base = F.col("mean_base")
    # The squared standard errors of the two means.
    se2_promo = F.col("error_promo")
    se2_base = F.col("error_base")
    dof_denominator = F.try_divide(se2_promo**2, F.col("n_promo") - 1) + F.try_divide(
        se2_base**2, F.col("n_base") - 1
    )
    se2 = F.try_divide(F.col("squares") / n, n - 1)
    return (
        _compute_moments(
            _select_dimension(groups, "promotion_flag"), ["promotion_flag"]
        )
        .agg(*_pivot_by_promotion(n=n, mean=F.col("mean"), error=se2))
        .select(
            null_to_zero("n_promo").alias("n_promo"),
            null_to_zero("n_base").alias("n_base"),
            mean_promo,
            mean_base,
            percent_change(mean_promo, mean_base).alias("lift_pct"),
            F.try_divide(mean_promo - mean_base, F.sqrt(se2_promo + se2_base)).alias(
                "t_statistic"
            ),
            F.try_divide((se2_promo + se2_base) ** 2, dof_denominator).alias("dof"),
        )
        .withColumn("p_value", p_value(t_tails, "t_statistic", "dof"))
    )


def anova_and_levene(groups: DataFrame) -> DataFrame:
    """Test whether units sold differ across store types in mean ('anova') and variance ('levene').

    Levene's test is the same ANOVA, applied to absolute deviations from each store type's median.
    """
    tests = {"anova": ["value"], "levene": [F.abs(F.col("value") - F.col("median"))]}
    samples = _select_dimension(groups, "store_type").select(
        stack_rows("test_name", ["value"], tests), "store_type", "n_rows"
    )

    n = F.col("n_rows")
    mean = F.col("mean")
    test_window = Window.partitionBy("test_name")
    sums_of_squares = (
        _compute_moments(samples, ["test_name", "store_type"])
        .withColumn(
            "grand_mean", F.sum(n * mean).over(test_window) / F.sum(n).over(test_window)
        )
        .groupBy("test_name")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum(n).alias("n_rows"),
            F.sum(n * (mean - F.col("grand_mean")) ** 2).alias("between"),
            F.sum("squares").alias("within"),
        )
    )
    statistic = F.try_divide(
        F.try_divide("between", "dof_between"), F.try_divide("within", "dof_within")
    )
    test_names_df = create_small_dataframe(
        groups.sparkSession,
        [{"test_name": name} for name in tests],
        build_schema(test_name=STRING),
    )
    return (
        test_names_df.join(sums_of_squares, "test_name", "left")
        .fillna(0)
        .withColumns(
            {"dof_between": F.col("n_groups") - 1, "dof_within": n - F.col("n_groups")}
        )
        .select(
            "test_name", "dof_between", "dof_within", statistic.alias("f_statistic")
        )
        .withColumn(
            "p_value", p_value(f_tail, "f_statistic", "dof_between", "dof_within")
        )
    )


def kruskal_wallis(groups: DataFrame) -> DataFrame:
    """Run the Kruskal-Wallis H test on units sold across store types, with tie correction."""
    ss_between = F.sum(F.col("rank_sum") ** 2 / F.col("n_rows"))
    statistic = (F.sum("n_rows") - 1) * F.try_divide(ss_between, F.sum("rank_squares"))
    return (
        _compute_rank_sums(groups, "store_type")
        .agg(
            total("n_rows").alias("n_rows"),
            F.count("*").alias("n_groups"),
            F.when(F.count("*") > 1, statistic).alias("h_statistic"),
        )
        .withColumn(
            "p_value", p_value(chi_square_tail, "h_statistic", F.col("n_groups") - 1)
        )
    )


def promotion_stockout_test(frequencies: DataFrame) -> DataFrame:
    """Run a Yates-corrected chi-square test of independence between promotions and stock-outs."""
    cells = {
        f"n_{group}_{stock}": (F.col("promotion_flag") == promo_flag)
        & (F.col("stockout_flag") == stockout_flag)
        for group, promo_flag in (("base", 0), ("promo", 1))
        for stock, stockout_flag in (("in", 0), ("out", 1))
    }
    base_in, base_out, promo_in, promo_out = (
        F.col(name).cast("double") for name in cells
    )
    n_base = base_in + base_out
    n_promo = promo_in + promo_out
    n = n_base + n_promo
    # In a 2 x 2 table every cell deviates equally from its expected count: by this value / n.
    scaled_deviation = clip_lower(
        F.abs(base_in * promo_out - base_out * promo_in) - n / 2, 0
    )
    margin_product = n_base * n_promo * (base_in + promo_in) * (base_out + promo_out)
    counts = [
        total(F.when(cell, F.col("n_rows"))).alias(name) for name, cell in cells.items()
    ]
    return (
        frequencies.agg(*counts)
        .withColumns(
            {
                "base_rate": F.try_divide(base_out, n_base),
                "promo_rate": F.try_divide(promo_out, n_promo),
                "odds_ratio": F.try_divide(promo_out * base_in, promo_in * base_out),
                "chi_square": F.try_divide(n * scaled_deviation**2, margin_product),
            }
        )
        .withColumn("p_value", p_value(chi_square_tail, "chi_square", F.lit(1)))
    )


def significance_report(
    frequencies: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Run all six tests and return one row per test, with the business question it answers.

    Pass ``groups`` to reuse the result of ``build_comparison_groups(frequencies)``.
    """
    groups = build_comparison_groups(frequencies) if groups is None else groups

    def format_result(
        result: DataFrame, question: str, n_rows: Column, stat_col: str
    ) -> DataFrame:
        return result.select(
            "test_name",
            F.lit(question).alias("question"),
            n_rows.alias("n_rows"),
            F.col(stat_col).alias("statistic"),
            "p_value",
            (F.col("p_value") < SIGNIFICANCE_LEVEL).alias("is_significant"),
        )

    def with_test_name(result: DataFrame, name: str) -> DataFrame:
        return result.withColumn("test_name", F.lit(name))

    n_two_sample_rows = F.col("n_promo") + F.col("n_base")
    n_anova_rows = F.col("dof_between") + F.col("dof_within") + 1
    n_contingency_rows = F.expr("n_base_in + n_base_out + n_promo_in + n_promo_out")
    mann_whitney_df = with_test_name(mann_whitney(groups), "mann_whitney")
    welch_df = with_test_name(welch_test(groups), "welch")
    kruskal_df = with_test_name(kruskal_wallis(groups), "kruskal")
    chi_square_df = with_test_name(promotion_stockout_test(frequencies), "chi_square")
    results = [
        format_result(
            mann_whitney_df, "promotion_lift", n_two_sample_rows, "u_statistic"
        ),
        format_result(welch_df, "promotion_lift", n_two_sample_rows, "t_statistic"),
        format_result(
            anova_and_levene(groups), "store_type", n_anova_rows, "f_statistic"
        ),
        format_result(kruskal_df, "store_type", F.col("n_rows"), "h_statistic"),
        format_result(
            chi_square_df, "promotion_stockout", n_contingency_rows, "chi_square"
        ),
    ]
    return reduce(DataFrame.union, results)
