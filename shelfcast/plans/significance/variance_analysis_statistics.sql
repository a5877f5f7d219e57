-- The F statistics of units sold, and of their distance from the median, between store types.
WITH typed AS (
    SELECT store_type, quantity_sold,
           abs(quantity_sold - median(quantity_sold) OVER (PARTITION BY store_type)) AS distance
    FROM master_table_build WHERE store_type IS NOT NULL
), samples AS (
    SELECT *, avg(x) OVER (PARTITION BY test_name) AS grand_mean,
           avg(x) OVER (PARTITION BY test_name, store_type) AS group_mean
    FROM (SELECT store_type, unnest(['anova', 'levene']) AS test_name,
                 unnest([quantity_sold, distance]) AS x FROM typed)
)
SELECT test_name, count(DISTINCT store_type) - 1 AS dof_between,
       count(x) - count(DISTINCT store_type) AS dof_within,
       sum((group_mean - grand_mean) ** 2) / nullif(dof_between, 0)
           / (nullif(sum((x - group_mean) ** 2), 0) / dof_within) AS f_statistic
FROM unnest(['anova', 'levene']) AS tests(test_name) LEFT JOIN samples USING (test_name)
GROUP BY test_name
