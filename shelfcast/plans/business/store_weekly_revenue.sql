-- Revenue per store and week, against the week before.
WITH weeks AS (
    SELECT store_id, date_trunc('week', date)::DATE AS week_start, city, store_type,
           count(DISTINCT date)::INT AS n_days, sum(revenue) AS revenue
    FROM master_table_build GROUP BY ALL
)
SELECT w.*, w.revenue / nullif(earlier.revenue, 0) AS growth_ratio
FROM weeks AS w
LEFT JOIN weeks AS earlier
    ON earlier.store_id = w.store_id AND earlier.week_start = w.week_start - 7
