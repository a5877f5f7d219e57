-- The naive forecast and its error on every labelled row.
SELECT *, 7 * coalesce(rolling_mean_7, 0) AS forecast, next_7_day_demand AS target,
       if(abs(target - forecast) < 1e-9, 0, target - forecast) AS miss
FROM feature_table_build JOIN holdout_split USING (date, store_id, product_id)
WHERE next_7_day_demand IS NOT NULL
