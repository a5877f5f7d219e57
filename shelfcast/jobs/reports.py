"""Jobs that build the standard business and statistical reports from the stored panel."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import business, significance
from shelfcast.operators.segments import build_product_segments, get_volatility_extremes
from shelfcast.schemas import PANEL_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_table, write_table

# Source columns for the summary's subject, detail and figure fields, by analysis.
_SUMMARY_COLUMNS = {
    "pareto": ("category", None, "cum_pct"),
    "store_trend": ("store_id", "week_start", "revenue"),
    "promo_lift": ("category", None, "lift_pct"),
    "weekend_lift": ("category", None, "lift_pct"),
    "volatility": ("product_id", "side", "cv_demand"),
    "stockouts": ("store_id", "category", "stockout_pct"),
}


def _write_analyses(
    df: DataFrame,
    analyses: Mapping[str, Callable[[DataFrame], DataFrame]],
    report_folder: str,
) -> dict[str, DataFrame]:
    """Run the analyses on ``df`` concurrently and write each result under its name."""

    def write_analysis(name: str) -> DataFrame:
        return write_table(analyses[name](df), f"{report_folder}/{name}")

    results = run_concurrently(
        df.sparkSession, *[partial(write_analysis, name) for name in analyses]
    )
    return dict(zip(analyses, results))


def _summarize_analysis(name: str, analysis_df: DataFrame) -> DataFrame:
    subject_col, detail_col, metric_col = _SUMMARY_COLUMNS[name]
    return analysis_df.select(
        F.lit(name).alias("analysis"),
        F.col(subject_col).alias("subject"),
        (F.col(detail_col).cast("string") if detail_col else F.lit("")).alias("detail"),
        F.col(metric_col).alias("figure"),
    )


def write_business_report(
    spark: SparkSession, panel_path: str, report_folder: str
) -> DataFrame:
    """Write the six business analyses and the segments as separate tables and return a summary."""
    panel_df = read_table(spark, panel_path, PANEL_SCHEMA)

    def analyze_volatility(df: DataFrame) -> DataFrame:
        return get_volatility_extremes(
            write_table(build_product_segments(df), f"{report_folder}/segments")
        )

    analyses = {
        "volatility": analyze_volatility,
        "pareto": business.category_pareto,
        "store_trend": business.store_weekly_revenue,
        "promo_lift": business.promotion_lift,
        "weekend_lift": business.weekend_lift,
        "stockouts": business.stockout_heatmap,
    }
    results = _write_analyses(panel_df, analyses, report_folder)
    return reduce(
        DataFrame.union, [_summarize_analysis(name, df) for name, df in results.items()]
    )


def write_significance_report(
    spark: SparkSession, panel_path: str, report_folder: str
) -> DataFrame:
    """Write the six hypothesis test results, the group summary and the normality check.

    The panel is scanned once, reading only the four columns needed for the sales frequencies.
    """
    frequencies_df = significance.compute_sales_frequencies(
        read_table(spark, panel_path, PANEL_SCHEMA)
    )
    analyses = {
        "hypothesis_tests": partial(significance.significance_report, frequencies_df),
        "sales_by_group": significance.group_summary,
        "sales_normality": significance.normality_check,
    }
    results = _write_analyses(
        significance.build_comparison_groups(frequencies_df), analyses, report_folder
    )
    return results["hypothesis_tests"]
