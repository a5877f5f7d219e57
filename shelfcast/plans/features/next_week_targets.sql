-- What happens in the next seven rows of the series, if there are seven.
SELECT date, store_id, product_id, (count(*) OVER ahead)::INT AS n_target_rows,
       if(n_target_rows = 7, sum(corrected_demand::DECIMAL(18, 2)) OVER ahead, NULL)::DOUBLE
           AS next_7_day_demand,
       if(n_target_rows = 7, max(stockout_flag) OVER ahead, NULL) AS stockout_next_7,
       if(n_target_rows = 7, max(
           if(stockout_flag = 1 OR corrected_demand > opening_stock::BIGINT + received_stock, 1, 0)
       ) OVER ahead, NULL) AS shortage_next_7
FROM master_table_build
WINDOW ahead AS (PARTITION BY store_id, product_id ORDER BY date
                 ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
