-- The split by time, with balanced weights on the train rows.
WITH split AS (
    SELECT *, max(date) FILTER (label IS NOT NULL) OVER () - 14 AS cutoff,
           CASE WHEN label IS NULL THEN 'unlabelled' WHEN date > cutoff THEN 'holdout'
                WHEN date <= cutoff - 7 THEN 'train' ELSE 'gap' END AS split_name
    FROM scored_ledger
)
SELECT date, store_id, product_id, split_name,
       if(split_name = 'train', count(*) OVER (PARTITION BY split_name)
           / (2 * count(*) OVER (PARTITION BY split_name, label)), NULL) AS class_weight
FROM split
