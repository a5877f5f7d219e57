-- The daily store-by-product panel.
SELECT date, store_id, product_id, city, store_type, region, floor_area_sqft, avg_daily_customers,
       category, sub_category, brand, mrp, cost_price, shelf_life_days, supplier_id,
       demand.quantity_sold, coalesce(revenue, 0) AS revenue,
       coalesce(avg_selling_price, mrp) AS avg_selling_price,
       coalesce(avg_discount_pct, 0) AS avg_discount_pct,
       coalesce(promotion_flag, 0) AS promotion_flag,
       opening_stock, received_stock, closing_stock, reorder_lvl, lead_days,
       is_censored, corrected_demand, temp_c, rain_mm, holiday, festival, weekend, local_event,
       stockout_flag, is_inventory_mismatch, is_imputed_temp, is_sparse_history
FROM ledger_audit
JOIN censored_demand_correction AS demand USING (date, store_id, product_id)
JOIN sparse_history_products USING (product_id)
LEFT JOIN daily_sales_rollup USING (date, store_id, product_id)
LEFT JOIN stores_clean USING (store_id)
LEFT JOIN products_clean USING (product_id)
LEFT JOIN weather_gap_fill USING (date, city)
