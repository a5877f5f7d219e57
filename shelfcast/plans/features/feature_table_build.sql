-- The panel with its 17 engineered columns.
SELECT panel.*, day_of_week, weekend_flag, month, week_no, festival_flag,
       lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_14, rolling_std_7,
       days_of_inventory, inventory_to_demand_ratio, reorder_gap,
       price_change, discount_pct, next_7_day_demand
FROM master_table_build AS panel
JOIN calendar_price_features USING (date, store_id, product_id)
JOIN demand_history_features USING (date, store_id, product_id)
JOIN stock_cover_features USING (date, store_id, product_id)
JOIN next_week_targets USING (date, store_id, product_id)
