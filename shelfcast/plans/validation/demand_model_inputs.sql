-- The demand model's 26 numbers and its indicators.
WITH numbers AS (
    SELECT date, store_id, product_id, day_of_week, weekend_flag, month, week_no,
           lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_14, rolling_std_7,
           days_of_inventory, inventory_to_demand_ratio, reorder_gap, discount_pct, price_change,
           promotion_flag, festival_flag, holiday, temp_c, rain_mm, local_event, shelf_life_days,
           lead_days, floor_area_sqft, avg_daily_customers, cv_demand,
           split_name, next_7_day_demand,
           list_filter([
               if(store_type_enc > 0, 'store_type=' || store_type, NULL),
               if(category_enc > 0, 'category=' || category, NULL),
               if(brand_enc > 0, 'brand=' || brand, NULL),
               if(abc_class_enc > 0, 'abc_class=' || abc_class, NULL),
               if(xyz_class_enc > 0, 'xyz_class=' || xyz_class, NULL)
           ], lambda indicator: indicator IS NOT NULL) AS indicators
    FROM coded_features
)
SELECT date, store_id, product_id, split_name, next_7_day_demand,
       coalesce(COLUMNS(* EXCLUDE (
           date, store_id, product_id, split_name, next_7_day_demand, indicators
       )), 0)::DOUBLE,
       indicators
FROM numbers
