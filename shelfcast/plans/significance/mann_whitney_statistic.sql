-- The Mann-Whitney statistic from a rank for every row. SQL has no function for the p-value.
WITH ranked AS (
    SELECT promotion_flag, count(*) OVER (PARTITION BY quantity_sold) AS t,
           rank() OVER (ORDER BY quantity_sold) + (t - 1) / 2 AS mean_rank
    FROM master_table_build
), sums AS (
    SELECT count(*) AS n, count(*) FILTER (promotion_flag = 1) AS n_promo, n - n_promo AS n_base,
           coalesce(sum(mean_rank) FILTER (promotion_flag = 1), 0) AS rank_sum,
           sum(t * t - 1) AS ties
    FROM ranked
)
SELECT n_promo, n_base, rank_sum - n_promo * (n_promo + 1) / 2 AS u_statistic,
       (u_statistic - n_promo * n_base / 2 - 0.5)
           / nullif(sqrt(n_promo * n_base / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0)
           AS z_score
FROM sums
