-- The stock-out model's 24 filled numbers and five codes.
WITH train AS (
    SELECT * FROM coded_features WHERE split_name = 'train'
), filled AS (
    SELECT date, store_id, product_id, split_name, stockout_next_7,
           coalesce(COLUMNS('^(lag|rolling_mean)_'), category_mean),
           coalesce(rolling_std_7, (SELECT median(rolling_std_7) FROM train)) AS rolling_std_7,
           day_of_week, weekend_flag, month, week_no, festival_flag, holiday, local_event,
           days_of_inventory, inventory_to_demand_ratio, reorder_gap, avg_discount_pct,
           promotion_flag, price_change, shelf_life_days, lead_days,
           coalesce(cv_demand, (SELECT median(cv_demand) FROM train)) AS cv_demand,
           temp_c, rain_mm, COLUMNS('_enc$')
    FROM coded_features
    LEFT JOIN (SELECT category, avg(corrected_demand) AS category_mean FROM train GROUP BY ALL)
        USING (category)
)
SELECT date, store_id, product_id, split_name, stockout_next_7,
       coalesce(COLUMNS(* EXCLUDE (
           date, store_id, product_id, split_name, stockout_next_7,
           store_type_enc, category_enc, brand_enc, abc_class_enc, xyz_class_enc
       )), 0)::DOUBLE,
       COLUMNS('_enc$')
FROM filled
