-- The feature table with its split, its label, and segments taken from the train rows only.
WITH split AS (
    SELECT features.*, split_name, stockout_next_7
    FROM feature_table_build AS features
    JOIN holdout_split USING (date, store_id, product_id)
    JOIN next_week_targets USING (date, store_id, product_id)
), train_products AS (
    SELECT product_id,
           round_even(round(1000 * stddev_samp(corrected_demand)
                            / nullif(avg(corrected_demand), 0), 6), 0) / 1000 AS cv_demand,
           sum(sum(revenue)) OVER (ORDER BY round(sum(revenue), 2) DESC, product_id)
               / nullif(sum(sum(revenue)) OVER (), 0) AS share
    FROM split WHERE split_name = 'train' AND category IS NOT NULL GROUP BY product_id
)
SELECT *, CASE WHEN share <= 0.7 THEN 'A' WHEN share <= 0.9 THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN cv_demand < 0.5 THEN 'X' WHEN cv_demand < 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM split LEFT JOIN train_products USING (product_id)
