"""Build the panel: a denormalized table with one row per date, store and product in the ledger.

It is built in stages, so a report can run only those it needs:

* ``observed_days``: joins the ledger to POS sales;
* ``build_daily_facts``, then ``product_days``: also add product attributes and corrected demand;
* ``with_stores`` and ``with_weather``: add the remaining attributes.

Dimension joins use no broadcast hints: Spark broadcasts a table whose size is under its
threshold, and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.censoring import (
    censored_flag,
    product_medians,
    with_corrected_demand,
    with_history_means,
)
from shelfcast.operators.dimensions import clean_products, clean_stores
from shelfcast.operators.ledger import audit_ledger
from shelfcast.operators.sales import clean_sales, daily_sales, summarize_sales_history
from shelfcast.operators.skew import (
    repartition_by_series,
    salted_left_join,
    estimate_series_partitions,
)
from shelfcast.operators.weather import CITY_DAY_KEY, interpolate_temperatures
from shelfcast.schemas import DAY_KEY, PANEL_SCHEMA, SERIES_KEY
from shelfcast.sources.raw import Sources
from shelfcast.sources.scratch import materialize

_ZERO_FILL_COLUMNS = ["quantity_sold", "revenue", "avg_discount_pct", "promotion_flag"]


def _fill_no_sale_days(df: DataFrame) -> DataFrame:
    filled = df.fillna(0, [name for name in _ZERO_FILL_COLUMNS if name in df.columns])
    return filled.withColumn("is_censored", censored_flag())


def observed_days(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join the ledger to daily sales, zero-fill missing sales and add the censoring flag.

    Both inputs are already partitioned by the day key, so the join needs no extra shuffle.
    """
    return _fill_no_sale_days(ledger.join(sales, DAY_KEY, "left"))


def join_ledger_and_sales(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the ``observed_days`` rows plus unmatched sales, which have a null ``in_ledger``.

    Unmatched sales are excluded from the panel but count towards a product's history. Uses a
    union and group-by because, unlike a full outer join, this preserves shared partitioning.
    """
    flagged_ledger = ledger.withColumn("in_ledger", F.lit(True))
    unioned = flagged_ledger.unionByName(sales, allowMissingColumns=True)
    # Preserve join semantics: rows with a null key column never match the other side.
    join_side = F.when(F.greatest(*map(F.isnull, DAY_KEY)), F.col("in_ledger")).alias(
        "side"
    )
    aggregates = [F.max(name).alias(name) for name in unioned.drop(*DAY_KEY).columns]
    return _fill_no_sale_days(
        unioned.groupBy(*DAY_KEY, join_side).agg(*aggregates).drop("side")
    )


def build_daily_facts(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Join the ledger and daily sales, add historical means and materialize the result.

    This is the only pass over the raw facts; downstream steps scan this narrow table. No extra
    shuffle is needed if the inputs are co-partitioned with ``repartition_by_series``.
    """
    return materialize(
        with_history_means(
            join_ledger_and_sales(ledger, sales), [*SERIES_KEY, "in_ledger"]
        )
    )


def build_daily_facts_from_sources(sources: Sources) -> DataFrame:
    """Build the daily fact table from the raw ledger and POS transactions."""
    n_partitions = estimate_series_partitions(
        sources.inventory, sources.pos_transactions
    )
    sales = daily_sales(
        repartition_by_series(clean_sales(sources.pos_transactions), n_partitions)
    )
    return build_daily_facts(audit_ledger(sources.inventory, n_partitions), sales)


def select_sale_dates(daily_facts: DataFrame) -> DataFrame:
    """Select ``product_id`` and ``date``, setting the date to null for rows without sales."""
    return daily_facts.select(
        "product_id", F.when(F.isnotnull("n_sales"), F.col("date")).alias("date")
    )


def _join_product_attributes(df: DataFrame, product_attributes: DataFrame) -> DataFrame:
    return salted_left_join(df, product_attributes, "product_id", "n_days", DAY_KEY)


def corrected_days(daily_facts: DataFrame) -> DataFrame:
    """Return ledger rows with corrected demand but no dimension attributes."""
    ledger_facts = daily_facts.filter("in_ledger")
    return with_corrected_demand(
        _join_product_attributes(
            ledger_facts, materialize(product_medians(ledger_facts))
        )
    )


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes and fill missing selling prices with the list price.

    ``products`` is a materialized table that includes each product's ``n_days``, which is used
    to salt hot keys.
    """
    price = F.coalesce("avg_selling_price", "mrp")
    return _join_product_attributes(df, products).withColumn("avg_selling_price", price)


def with_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store attributes, keeping rows with no matching store."""
    return rows.join(stores, "store_id", "left")


def with_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather and calendar flags of the store's city."""
    return rows.join(weather, CITY_DAY_KEY, "left")


def build_demand_estimates(daily_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return ledger rows with product attributes, the sparse-history flag and all three estimates.

    Product statistics and attributes are combined first, so the fact table is joined on
    ``product_id`` only once.
    """
    ledger_facts = daily_facts.filter("in_ledger")
    product_attributes = (
        product_medians(ledger_facts)
        .join(
            summarize_sales_history(select_sale_dates(daily_facts)),
            "product_id",
            "left",
        )
        .join(products, "product_id", "left")
    )
    return with_products(ledger_facts, materialize(product_attributes))


def product_days(daily_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``build_demand_estimates`` output with corrected demand replacing the estimates."""
    return with_corrected_demand(build_demand_estimates(daily_facts, products))


def assemble_panel(
    daily_facts: DataFrame, products: DataFrame, stores: DataFrame, weather: DataFrame
) -> DataFrame:
    """Assemble the 37-column panel from daily facts and cleaned dimension tables."""
    enriched = product_days(daily_facts, products)
    return with_weather(with_stores(enriched, stores), weather).select(
        *PANEL_SCHEMA.names
    )


def build_panel(sources: Sources, daily_facts: DataFrame | None = None) -> DataFrame:
    """Build the 37-column panel from the raw sources, reusing ``daily_facts`` if provided."""
    return assemble_panel(
        build_daily_facts_from_sources(sources) if daily_facts is None else daily_facts,
        clean_products(sources.products),
        clean_stores(sources.stores),
        interpolate_temperatures(sources.external_factors),
    )
