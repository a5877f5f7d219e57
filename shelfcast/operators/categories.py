"""Category-level aggregation that avoids joining daily rows to the product table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_totals(
    df: DataFrame,
    products: DataFrame | None,
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Sum each measure by category and the ``by`` columns, excluding rows with no category.

    ``category`` is looked up in ``products`` if given, and must otherwise be a column of ``df``.
    Rows are pre-aggregated by product before the join, so high-volume products do not cause skew.
    """
    if products is not None:
        sum_exprs = [F.sum(expr).alias(name) for name, expr in measures.items()]
        categories_df = products.select("product_id", "category")
        df = (
            df.groupBy("product_id", *by)
            .agg(*sum_exprs)
            .join(categories_df, "product_id")
        )
        measures = {name: F.col(name) for name in measures}
    categorised_df = df.filter(F.col("category").isNotNull())
    return categorised_df.groupBy("category", *by).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
