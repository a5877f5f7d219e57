-- Runs of stock-out rows: within one, the row's number runs level with its number among them.
WITH numbered AS (
    SELECT *, max(date) OVER (PARTITION BY store_id, product_id) AS last_date,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY date)
           - row_number() OVER (PARTITION BY store_id, product_id, stockout_flag ORDER BY date)
               AS run
    FROM master_table_build
)
SELECT store_id, product_id, min(date) AS start_date, max(date) AS end_date,
       count(*)::INT AS n_days, sum(corrected_demand - quantity_sold) AS lost_units,
       end_date = last_date AS is_open
FROM numbered WHERE stockout_flag = 1 GROUP BY store_id, product_id, run, last_date
