-- Sales and corrected demand per category and day.
SELECT category, date, count(*) AS n_rows, count(*) FILTER (is_censored = 1) AS n_censored,
       sum(quantity_sold) AS units_sold, sum(corrected_demand) AS corrected_units,
       avg(corrected_units) OVER (
           PARTITION BY category ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS corrected_mean_7d
FROM master_table_build WHERE category IS NOT NULL GROUP BY category, date
