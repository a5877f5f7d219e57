-- The last ten rows of each series.
SELECT store_id, product_id, date,
       (row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC))::INT AS recency,
       corrected_demand, next_7_day_demand, rolling_mean_7, closing_stock
FROM feature_table_build QUALIFY recency <= 10
