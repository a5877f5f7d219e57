-- Actual against forecast demand per day for the chain, categories and stores.
SELECT date, dimension, segment, count(*) AS n_rows, sum(target) AS actual_total,
       sum(forecast) AS forecast_total, avg(abs(miss)) AS mae,
       sum(abs(miss)) / nullif(actual_total, 0) AS wape
FROM (
    SELECT date, target, forecast, miss, unnest(['chain', 'category', 'store']) AS dimension,
           unnest(['ALL', category, store_id]) AS segment
    FROM baseline_errors
)
WHERE segment IS NOT NULL GROUP BY date, dimension, segment
