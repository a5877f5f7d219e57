-- The mean stock-level risk score with each flag on and off.
SELECT category, driver, count(*) FILTER (state = 1) AS n_on, count(*) FILTER (state = 0) AS n_off,
       avg(risk_score) FILTER (state = 1) AS mean_on,
       avg(risk_score) FILTER (state = 0) AS mean_off, mean_on - mean_off AS lift
FROM (
    SELECT category, risk_score,
           unnest(['promotion_flag', 'weekend_flag', 'festival_flag', 'holiday']) AS driver,
           unnest([promotion_flag, weekend_flag, festival_flag, holiday]) AS state
    FROM feature_table_build JOIN scored_ledger USING (date, store_id, product_id)
)
WHERE category IS NOT NULL GROUP BY category, driver
