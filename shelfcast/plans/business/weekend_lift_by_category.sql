-- Mean units sold on weekdays and at weekends.
SELECT category, count(*) FILTER (weekend = 0) AS n_weekday,
       count(*) FILTER (weekend = 1) AS n_weekend,
       avg(quantity_sold) FILTER (weekend = 0) AS mean_weekday,
       avg(quantity_sold) FILTER (weekend = 1) AS mean_weekend,
       100 * (mean_weekend - mean_weekday) / nullif(mean_weekday, 0) AS lift_pct
FROM master_table_build WHERE category IS NOT NULL AND weekend IS NOT NULL GROUP BY category
