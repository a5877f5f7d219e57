"""ABC-XYZ segmentation of products by revenue contribution and demand volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_float_noise, exact_mean
from shelfcast.operators.ordering import top_n, with_running_totals
from shelfcast.schemas import SEGMENTS_SCHEMA, STRING, build_schema
from shelfcast.sources.scratch import create_small_dataframe

# Upper bounds of the cumulative revenue share for classes A and B (inclusive), and of the
# coefficient of variation for classes X and Y (exclusive).
A_SHARE, B_SHARE = 0.70, 0.90
X_VARIATION, Y_VARIATION = 0.5, 1.0

# Default classes for products missing from the segment table.
DEFAULT_SEGMENT = {"abc_class": "C", "xyz_class": "Z", "abc_xyz": "CZ"}
MARGIN_LABEL = "All"


def abc_class(cumulative_share: Column) -> Column:
    """Classify as 'A', 'B' or 'C' by cumulative revenue share, including the product's own."""
    share = F.round(cumulative_share, 14)
    return F.when(share <= A_SHARE, "A").when(share <= B_SHARE, "B").otherwise("C")


def xyz_class(cv: Column) -> Column:
    """Classify as 'X', 'Y' or 'Z' by the coefficient of variation of daily demand."""
    return F.when(cv < X_VARIATION, "X").when(cv < Y_VARIATION, "Y").otherwise("Z")


def compute_product_volatility(daily_df: DataFrame) -> DataFrame:
    """Compute revenue, demand statistics and XYZ class for each product that has a category."""
    cv = F.bround(round_float_noise(F.try_divide("std_demand", "mean_demand")), 3)
    return (
        daily_df.filter(F.col("category").isNotNull())
        .groupBy("product_id", "category")
        .agg(
            F.sum("revenue").alias("total_rev"),
            exact_mean("corrected_demand").alias("mean_demand"),
            F.stddev_samp("corrected_demand").alias("std_demand"),
        )
        .withColumn("cv_demand", cv)
        .withColumn("xyz_class", xyz_class(F.col("cv_demand")))
    )


def build_product_segments(daily_df: DataFrame) -> DataFrame:
    """Build the segment table, ranking products by revenue rounded to the cent, then by id."""
    revenue_order = [F.round("total_rev", 2).desc(), "product_id"]
    ranked = with_running_totals(
        compute_product_volatility(daily_df), revenue_order, ["total_rev"]
    )
    return (
        ranked.withColumn("rev_share", F.try_divide("total_rev", "total_total_rev"))
        .withColumn(
            "cum_rev_share", F.try_divide("running_total_rev", "total_total_rev")
        )
        .withColumn("abc_class", abc_class(F.col("cum_rev_share")))
        .withColumn("abc_xyz", F.concat("abc_class", "xyz_class"))
        .select(*SEGMENTS_SCHEMA.names)
    )


def with_segments(df: DataFrame, segments: DataFrame, *columns: str) -> DataFrame:
    """Add the named segment columns. Unmatched products default to classes C and Z."""
    defaults = {
        name: F.coalesce(name, F.lit(DEFAULT_SEGMENT[name]))
        for name in columns
        if name in DEFAULT_SEGMENT
    }
    joined = df.join(segments.select("product_id", *columns), "product_id", "left")
    return joined.withColumns(defaults)


def build_segment_crosstab(segments: DataFrame) -> DataFrame:
    """Cross-tabulate product counts and revenue by class, including margins and empty cells."""
    class_cols = ["abc_class", "xyz_class"]
    grid = create_small_dataframe(
        segments.sparkSession,
        [
            {"abc_class": a, "xyz_class": x}
            for a in (*"ABC", MARGIN_LABEL)
            for x in (*"XYZ", MARGIN_LABEL)
        ],
        build_schema(abc_class=STRING, xyz_class=STRING),
    )
    cells = (
        segments.cube(*class_cols)
        .agg(F.count("*").alias("n_products"), F.sum("total_rev").alias("total_rev"))
        .fillna(MARGIN_LABEL, class_cols)
    )
    return grid.join(cells, class_cols, "left").fillna(0)


def get_volatility_extremes(
    products: DataFrame, n_volatile: int = 15, n_stable: int = 10
) -> DataFrame:
    """Return the products with the most volatile and the most stable demand."""
    products_with_cv = products.filter(F.col("cv_demand").isNotNull())

    def select_top_products(label: str, order: Column, limit: int) -> DataFrame:
        return top_n(products_with_cv, [order, "product_id"], limit).select(
            F.lit(label).alias("side"),
            "place",
            "product_id",
            "category",
            "cv_demand",
            "xyz_class",
        )

    most_volatile = select_top_products("volatile", F.desc("cv_demand"), n_volatile)
    return most_volatile.union(
        select_top_products("stable", F.asc("cv_demand"), n_stable)
    )
