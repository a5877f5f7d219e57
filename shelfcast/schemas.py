"""Schemas of the raw sources and of the intermediate tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# A series is one product in one store. It has at most one row per day, so its length is bounded by
# the date range regardless of chain size. Every row-level window in the library relies on this.
SERIES_KEY = ["store_id", "product_id"]
DAY_KEY = ["date", "store_id", "product_id"]


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SCHEMA = build_schema(
    transaction_id=STRING,
    date=DATE,
    store_id=STRING,
    product_id=STRING,
    quantity=INT,
    selling_price=DOUBLE,
    discount_pct=DOUBLE,
    promotion_flag=INT,
    customer_id=STRING,
    payment_mode=STRING,
    hour=INT,
)
STORE_ATTRIBUTES_SCHEMA = build_schema(
    city=STRING,
    store_type=STRING,
    region=STRING,
    floor_area_sqft=INT,
    avg_daily_customers=INT,
)
PRODUCT_ATTRIBUTES_SCHEMA = build_schema(
    category=STRING,
    sub_category=STRING,
    brand=STRING,
    mrp=DOUBLE,
    cost_price=DOUBLE,
    shelf_life_days=INT,
    supplier_id=STRING,
)
WEATHER_READINGS_SCHEMA = build_schema(
    temp_c=DOUBLE,
    rain_mm=DOUBLE,
    holiday=INT,
    festival=INT,
    weekend=INT,
    local_event=INT,
)

RAW_SCHEMAS = {
    "pos_transactions": build_schema(SALES_SCHEMA, logged_at=TIMESTAMP),
    "inventory": build_schema(
        date=DATE,
        store=STRING,
        product=STRING,
        opening=INT,
        received=INT,
        sold=INT,
        closing=INT,
        reorder_lvl=INT,
        lead_days=INT,
    ),
    "products": build_schema(
        build_schema(product_id=STRING), PRODUCT_ATTRIBUTES_SCHEMA
    ),
    "stores": build_schema(
        store_id=STRING,
        city=STRING,
        store_type=STRING,
        floor_area_sqft=INT,
        avg_daily_customers=INT,
        region=STRING,
    ),
    "external_factors": build_schema(
        build_schema(date=DATE, city=STRING), WEATHER_READINGS_SCHEMA
    ),
    "purchase_orders": build_schema(
        po_id=BIGINT,
        store_id=STRING,
        product_id=STRING,
        order_date=DATE,
        due_date=DATE,
        quantity=INT,
        received_date=DATE,
    ),
    "pos_csv_lines": build_schema(file_name=STRING, line_no=BIGINT, line=STRING),
    "holiday_calendar": build_schema(
        date=DATE, label=STRING, is_holiday=INT, is_festival=INT, is_projected=INT
    ),
    "climate_normals": build_schema(
        city=STRING,
        month=INT,
        avg_temp_c=DOUBLE,
        avg_rain_mm=DOUBLE,
        is_interpolated=INT,
    ),
    "whatif_scenarios": build_schema(
        scenario_id=BIGINT,
        label=STRING,
        discount_pct=DOUBLE,
        promotion_flag=INT,
        extra_lead_days=INT,
        festival_flag=INT,
    ),
}

_DAY_KEY_SCHEMA = build_schema(date=DATE, store_id=STRING, product_id=STRING)
SALES_MEASURES_SCHEMA = build_schema(
    quantity_sold=DOUBLE,
    revenue=DOUBLE,
    avg_selling_price=DOUBLE,
    avg_discount_pct=DOUBLE,
    promotion_flag=INT,
)
DAILY_SALES_SCHEMA = build_schema(
    _DAY_KEY_SCHEMA, build_schema(n_sales=BIGINT), SALES_MEASURES_SCHEMA
)

PANEL_SCHEMA = build_schema(
    _DAY_KEY_SCHEMA,
    STORE_ATTRIBUTES_SCHEMA,
    PRODUCT_ATTRIBUTES_SCHEMA,
    SALES_MEASURES_SCHEMA,
    build_schema(
        opening_stock=INT,
        received_stock=INT,
        closing_stock=INT,
        reorder_lvl=INT,
        lead_days=INT,
        is_censored=INT,
        corrected_demand=DOUBLE,
    ),
    WEATHER_READINGS_SCHEMA,
    stockout_flag=INT,
    is_inventory_mismatch=INT,
    is_imputed_temp=INT,
    is_sparse_history=INT,
)
ENGINEERED_FEATURES_SCHEMA = build_schema(
    day_of_week=INT,
    weekend_flag=INT,
    month=INT,
    week_no=INT,
    festival_flag=INT,
    lag_1=DOUBLE,
    lag_7=DOUBLE,
    lag_14=DOUBLE,
    rolling_mean_7=DOUBLE,
    rolling_mean_14=DOUBLE,
    rolling_std_7=DOUBLE,
    days_of_inventory=DOUBLE,
    inventory_to_demand_ratio=DOUBLE,
    reorder_gap=BIGINT,
    price_change=DOUBLE,
    discount_pct=DOUBLE,
    next_7_day_demand=DOUBLE,
)
FEATURES_SCHEMA = build_schema(PANEL_SCHEMA, ENGINEERED_FEATURES_SCHEMA)
SEGMENTS_SCHEMA = build_schema(
    product_id=STRING,
    category=STRING,
    total_rev=DOUBLE,
    mean_demand=DOUBLE,
    std_demand=DOUBLE,
    cv_demand=DOUBLE,
    rev_share=DOUBLE,
    cum_rev_share=DOUBLE,
    abc_class=STRING,
    xyz_class=STRING,
    abc_xyz=STRING,
)
REORDER_PLAN_SCHEMA = build_schema(
    store_id=STRING,
    product_id=STRING,
    abc_xyz=STRING,
    z_score=DOUBLE,
    current_stock=INT,
    forecast_7day=BIGINT,
    safety_stock=BIGINT,
    recommended_stock=BIGINT,
    reorder_qty=BIGINT,
)
RECOMMENDATIONS_SCHEMA = build_schema(
    store_id=STRING,
    product_id=STRING,
    category=STRING,
    brand=STRING,
    city=STRING,
    current_stock=INT,
    forecast_7day=BIGINT,
    stockout_probability=DOUBLE,
    risk_tier=STRING,
    reorder_qty=BIGINT,
    reason=STRING,
    manager_action=STRING,
    abc_xyz=STRING,
    safety_stock=BIGINT,
    forecast_source=STRING,
)
DAILY_ORDERS_SCHEMA = build_schema(
    store_id=STRING,
    product_id=STRING,
    abc_xyz=STRING,
    current_stock=INT,
    incoming_stock=BIGINT,
    overdue_stock=BIGINT,
    forecast_7day=BIGINT,
    forecast_source=STRING,
    z_score=DOUBLE,
    safety_stock=BIGINT,
    reorder_qty=BIGINT,
    critical_ratio=DOUBLE,
    nudged_z=DOUBLE,
    nudged_safety_stock=BIGINT,
    nudged_reorder_qty=BIGINT,
    stockout_probability=DOUBLE,
    risk_tier=STRING,
    reason=STRING,
    manager_action=STRING,
)


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatch`` if ``df`` is missing any column of ``schema``."""
    actual_columns = set(df.columns)
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise SchemaMismatch(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def cast_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast columns to match ``schema``, raising an error if any are missing."""
    require_columns(df, schema, table_name)
    if df.schema == schema:
        return df
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def check_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema``, raising an error on missing columns or type mismatches."""
    require_columns(df, schema, table_name)
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaMismatch(
            f"{table_name} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df.select(*schema.names)
