-- The holdout's positives and negatives at each distinct stock-level risk score.
SELECT risk_score, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives
FROM scored_ledger JOIN holdout_split USING (date, store_id, product_id)
WHERE split_name = 'holdout' GROUP BY risk_score
