-- Fifty equal bins of the naive forecast's holdout errors.
WITH described AS (
    SELECT miss, min(miss) OVER () AS min_residual, max(miss) OVER () AS max_residual,
           avg(miss) OVER () AS mean_residual, stddev_pop(miss) OVER () AS std_residual
    FROM baseline_errors WHERE split_name = 'holdout'
)
SELECT bin, count(*) FILTER (bin = if(min_residual = max_residual, 0, least(
           floor(50 * (miss - min_residual) / (max_residual - min_residual) + 1e-9), 49
       ))) AS n_rows,
       min_residual, max_residual, mean_residual, std_residual
FROM (SELECT *, unnest(range(50))::INT AS bin FROM described) GROUP BY ALL
