-- The naive forecast's errors on the holdout and on each fold.
SELECT coalesce('fold_' || fold, 'holdout') AS block, count(*) AS n_rows, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss) / nullif(target, 0)) AS mape,
       sum(abs(miss)) / nullif(sum(target), 0) AS wape,
       if(min(target) < max(target), 1 - sum(miss ** 2) / regr_sxx(target, target), NULL) AS r2
FROM baseline_errors LEFT JOIN time_series_folds ON date BETWEEN valid_start AND valid_end
WHERE split_name = 'holdout' OR fold IS NOT NULL GROUP BY block
