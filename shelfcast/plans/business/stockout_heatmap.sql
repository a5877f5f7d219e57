-- The share of stock-out days per store and category.
SELECT store_id, category, count(*) AS n_rows, count(*) FILTER (stockout_flag = 1) AS n_stockouts,
       100 * n_stockouts / n_rows AS stockout_pct
FROM master_table_build WHERE category IS NOT NULL GROUP BY store_id, category
