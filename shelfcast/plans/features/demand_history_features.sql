-- Lags and rolling statistics, with the category's mean for sparse products.
WITH established AS (
    SELECT category, avg(corrected_demand) AS mean_demand
    FROM master_table_build WHERE is_sparse_history = 0 GROUP BY ALL
), days AS (
    SELECT *, corrected_demand::DECIMAL(18, 2) AS demand,
           if(is_sparse_history = 1, coalesce(mean_demand, 0), NULL) AS fallback
    FROM master_table_build LEFT JOIN established USING (category)
)
SELECT date, store_id, product_id,
       coalesce(lag(corrected_demand, 1) OVER series, fallback) AS lag_1,
       coalesce(lag(corrected_demand, 7) OVER series, fallback) AS lag_7,
       coalesce(lag(corrected_demand, 14) OVER series, fallback) AS lag_14,
       coalesce(avg(demand) OVER week, fallback) AS rolling_mean_7,
       coalesce(avg(demand) OVER fortnight, fallback) AS rolling_mean_14,
       list_stddev_samp(list(corrected_demand) OVER week) AS rolling_std_7
FROM days
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date),
       week AS (PARTITION BY store_id, product_id ORDER BY date
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       fortnight AS (PARTITION BY store_id, product_id ORDER BY date
                     ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
