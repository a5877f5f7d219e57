-- Welch's t and its degrees of freedom.
WITH moments AS (
    SELECT count(promo) AS n_promo, count(base) AS n_base,
           avg(promo) AS mean_promo, avg(base) AS mean_base,
           var_samp(promo) / n_promo AS a, var_samp(base) / n_base AS b
    FROM (
        SELECT if(promotion_flag = 1, quantity_sold, NULL) AS promo,
               if(promotion_flag = 0, quantity_sold, NULL) AS base
        FROM master_table_build
    )
)
SELECT n_promo, n_base, mean_promo, mean_base,
       100 * (mean_promo - mean_base) / nullif(mean_base, 0) AS lift_pct,
       (mean_promo - mean_base) / nullif(sqrt(a + b), 0) AS t_statistic,
       (a + b) ** 2 / nullif(a * a / (n_promo - 1) + b * b / (n_base - 1), 0) AS dof
FROM moments
