"""Queries on revenue, segments, lost sales and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.reports import write_business_report
from shelfcast.operators import business, kpis, lost_sales, segments
from shelfcast.operators.panel import with_stores
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_table


def abc_xyz_segments(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write and return product segments by revenue (ABC) and demand volatility (XYZ)."""
    segments_df = segments.build_product_segments(
        DerivedTables(spark, raw_folder).product_days
    )
    return write_table(segments_df, create_scratch_output(spark).segments)


def segment_crosstab(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Cross-tabulate product counts and revenue by ABC and XYZ class, with marginal totals."""
    segments_df = segments.build_product_segments(
        DerivedTables(spark, raw_folder).product_days
    )
    return segments.build_segment_crosstab(segments_df)


def volatility_extremes(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the 15 products with the highest demand volatility and the 10 with the lowest."""
    volatility_df = segments.compute_product_volatility(
        DerivedTables(spark, raw_folder).product_days
    )
    return segments.get_volatility_extremes(materialize(volatility_df))


def business_question_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the panel, run the business report job and return the summary of its six analyses."""
    output = create_scratch_output(spark)
    write_table(DerivedTables(spark, raw_folder).panel, output.panel)
    return write_business_report(spark, output.panel, output.reports)


def category_revenue_pareto(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rank categories by revenue, with their shares and cumulative shares."""
    tables = DerivedTables(spark, raw_folder)
    return business.category_pareto(tables.observed_days, tables.products)


def store_weekly_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute weekly revenue and week-over-week growth per store."""
    return business.store_weekly_revenue(
        DerivedTables(spark, raw_folder).observed_by_store
    )


def promo_lift_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the sales lift on promotion days per category."""
    tables = DerivedTables(spark, raw_folder)
    return business.promotion_lift(tables.observed_days, tables.products)


def weekend_lift_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare weekend and weekday sales per category."""
    tables = DerivedTables(spark, raw_folder)
    return business.weekend_lift(
        tables.with_place(tables.observed_days), tables.products
    )


def stockout_heatmap(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute stock-out frequency per store and category."""
    tables = DerivedTables(spark, raw_folder)
    return business.stockout_heatmap(tables.ledger, tables.products)


def category_demand_trend(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare recorded sales with corrected demand per category and day."""
    return business.category_demand_trend(DerivedTables(spark, raw_folder).product_days)


def stockout_episodes(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find runs of consecutive stock-out days, with their duration and lost demand."""
    return lost_sales.find_stockout_episodes(
        DerivedTables(spark, raw_folder).corrected_days
    )


def lost_sales_estimate(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate units and revenue lost to stock-outs per series, overall and in the last 30 days."""
    tables = DerivedTables(spark, raw_folder)
    return lost_sales.lost_sales_by_series(tables.product_days, tables.today)


def top_lost_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the 20 series with the largest stock-out losses in the last 30 days."""
    tables = DerivedTables(spark, raw_folder)
    return lost_sales.get_top_lost_sales(
        with_stores(tables.product_days, tables.stores), tables.today
    )


def kpi_rollup(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Roll up retail KPIs at the chain, store and store-category levels."""
    tables = DerivedTables(spark, raw_folder)
    return kpis.compute_kpi_rollup(tables.product_days, tables.today)


def executive_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return one row: recent revenue, growth, stock-outs, losses, stock value, at-risk products."""
    tables = DerivedTables(spark, raw_folder)
    return kpis.build_executive_summary(tables.series_features, tables.today)


def store_health_score(
    spark: SparkSession, raw_folder: str, target_turnover: float = kpis.TARGET_TURNOVER
) -> DataFrame:
    """Compute a health score and status colour for each store and for the chain."""
    return kpis.compute_health_scores(kpi_rollup(spark, raw_folder), target_turnover)
