-- Products classed by cumulative revenue share and by variation of demand.
WITH totals AS (
    SELECT product_id, category, sum(revenue) AS total_rev, avg(corrected_demand) AS mean_demand,
           stddev_samp(corrected_demand) AS std_demand
    FROM master_table_build WHERE category IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *,
           round_even(round(1000 * std_demand / nullif(mean_demand, 0), 6), 0) / 1000 AS cv_demand,
           total_rev / nullif(sum(total_rev) OVER (), 0) AS rev_share,
           sum(total_rev) OVER (ORDER BY round(total_rev, 2) DESC, product_id)
               / nullif(sum(total_rev) OVER (), 0) AS cum_rev_share
    FROM totals
)
SELECT *,
       CASE WHEN cum_rev_share <= 0.7 THEN 'A' WHEN cum_rev_share <= 0.9 THEN 'B' ELSE 'C' END
           AS abc_class,
       CASE WHEN cv_demand < 0.5 THEN 'X' WHEN cv_demand < 1 THEN 'Y' ELSE 'Z' END AS xyz_class,
       abc_class || xyz_class AS abc_xyz
FROM shares
