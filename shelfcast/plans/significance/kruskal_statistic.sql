-- The Kruskal-Wallis statistic from a rank for every row.
WITH ranked AS (
    SELECT store_type, count(*) OVER (PARTITION BY quantity_sold) AS t,
           rank() OVER (ORDER BY quantity_sold) + (t - 1) / 2 AS mean_rank
    FROM master_table_build WHERE store_type IS NOT NULL
), per_type AS (
    SELECT count(*) AS size, sum(mean_rank) AS rank_sum, sum(t * t - 1) AS ties
    FROM ranked GROUP BY store_type
)
SELECT coalesce(sum(size), 0)::BIGINT AS n_rows, count(*) AS n_groups,
       if(n_groups < 2, NULL,
          (12 / (n_rows * (n_rows + 1)) * sum(rank_sum ** 2 / size) - 3 * (n_rows + 1))
          / nullif(1 - sum(ties) / (n_rows ** 3 - n_rows), 0)) AS h_statistic
FROM per_type
