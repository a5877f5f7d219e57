-- The naive forecast's holdout errors by revenue class and store type.
SELECT dimension, segment, count(*) AS n_rows, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss) / nullif(target, 0)) AS mape,
       sum(abs(miss)) / nullif(sum(target), 0) AS wape,
       if(min(target) < max(target), 1 - sum(miss ** 2) / regr_sxx(target, target), NULL) AS r2
FROM (
    SELECT target, miss, unnest(['abc_class', 'store_type']) AS dimension,
           unnest([coalesce(abc_class, 'C'), store_type]) AS segment
    FROM baseline_errors LEFT JOIN abc_xyz_segments USING (product_id)
    WHERE split_name = 'holdout'
)
WHERE segment IS NOT NULL GROUP BY dimension, segment HAVING n_rows >= 10
