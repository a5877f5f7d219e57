-- Closing stock against recent demand, today's demand and the reorder level.
SELECT date, store_id, product_id,
       least(coalesce(closing_stock / nullif(rolling_mean_7, 0), 0), 999) AS days_of_inventory,
       least(coalesce(closing_stock / nullif(corrected_demand, 0), 0), 999)
           AS inventory_to_demand_ratio,
       reorder_lvl::BIGINT - closing_stock AS reorder_gap
FROM master_table_build JOIN demand_history_features USING (date, store_id, product_id)
