"""Queries that test hypotheses about daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.reports import write_significance_report
from shelfcast.operators import significance
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.sources.tables import write_table


def _promotion_frequencies(spark: SparkSession, raw_folder: str) -> DataFrame:
    daily_df = DerivedTables(spark, raw_folder).observed_days
    return significance.compute_sales_frequencies(
        daily_df, ["promotion_flag", "stockout_flag"]
    )


def _build_promotion_groups(spark: SparkSession, raw_folder: str) -> DataFrame:
    return significance.build_comparison_groups(
        _promotion_frequencies(spark, raw_folder)
    )


def _build_all_factor_groups(spark: SparkSession, raw_folder: str) -> DataFrame:
    daily_df = DerivedTables(spark, raw_folder).observed_by_store
    return significance.build_comparison_groups(
        significance.compute_sales_frequencies(daily_df)
    )


def hypothesis_test_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the panel, run the significance report job and return its six test results."""
    output = create_scratch_output(spark)
    write_table(DerivedTables(spark, raw_folder).panel, output.panel)
    return write_significance_report(spark, output.panel, output.reports)


def demand_group_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute summary statistics of daily units sold by promotion status and by store type."""
    return significance.group_summary(_build_all_factor_groups(spark, raw_folder))


def demand_normality_check(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Check daily sales on and off promotion for the normality assumed by tests of means."""
    return significance.normality_check(_build_promotion_groups(spark, raw_folder))


def promo_mann_whitney(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Test whether sales rank higher on promotion days than on other days (Mann-Whitney U)."""
    return significance.mann_whitney(_build_promotion_groups(spark, raw_folder))


def promo_welch_test(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate and test the difference in mean sales on and off promotion (Welch's t-test)."""
    return significance.welch_test(_build_promotion_groups(spark, raw_folder))


def promo_stockout_chi_square(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run a chi-square test of stock-outs against promotions, with rates and the odds ratio."""
    return significance.promotion_stockout_test(
        _promotion_frequencies(spark, raw_folder)
    )


def store_type_anova_levene(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Test whether daily sales differ across store types in mean (ANOVA) and variance (Levene)."""
    return significance.anova_and_levene(_build_all_factor_groups(spark, raw_folder))


def store_type_kruskal(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Test whether daily sales ranks differ across store types (Kruskal-Wallis)."""
    return significance.kruskal_wallis(_build_all_factor_groups(spark, raw_folder))
