-- Skewness, kurtosis and the Jarque-Bera statistic on and off promotion.
SELECT promotion_flag, count(*) AS n_rows, avg(d ** 3) / nullif(avg(d ** 2), 0) ** 1.5 AS skewness,
       avg(d ** 4) / nullif(avg(d ** 2), 0) ** 2 - 3 AS excess_kurtosis,
       n_rows / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera
FROM (
    SELECT promotion_flag,
           quantity_sold - avg(quantity_sold) OVER (PARTITION BY promotion_flag) AS d
    FROM master_table_build
)
GROUP BY promotion_flag
