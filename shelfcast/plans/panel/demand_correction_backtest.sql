-- The three estimates and the first of them that exists, held against uncensored days' sales.
WITH estimated AS (
    SELECT category, is_censored, quantity_sold,
        round_even(avg(100 * quantity_sold) FILTER (is_censored = 0) OVER (
            PARTITION BY store_id, product_id, isodow(date) ORDER BY date
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) / 100 AS by_weekday,
        round_even(avg(100 * quantity_sold) FILTER (is_censored = 0) OVER (
            PARTITION BY store_id, product_id ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 100 AS by_series,
        median(quantity_sold) FILTER (is_censored = 0) OVER (PARTITION BY product_id) AS by_product
    FROM master_table_build
), misses AS (
    SELECT category, quantity_sold,
           unnest(['weekday', 'series', 'product', 'chosen']) AS estimate_source,
           unnest([by_weekday, by_series, by_product, coalesce(by_weekday, by_series, by_product)])
               - quantity_sold AS miss
    FROM estimated WHERE is_censored = 0 AND category IS NOT NULL
)
SELECT category, estimate_source, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sum(abs(miss)) / nullif(sum(quantity_sold), 0) AS wape
FROM misses WHERE miss IS NOT NULL GROUP BY ALL
