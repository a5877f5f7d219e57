-- One row for management.
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       count(DISTINCT store_id) AS n_stores, count(DISTINCT product_id) AS n_products,
       coalesce(sum(revenue) FILTER (age < 30), 0) AS revenue_30d,
       100 * (revenue_30d / nullif(sum(revenue) FILTER (age BETWEEN 30 AND 59), 0) - 1)
           AS growth_pct,
       avg(stockout_flag) FILTER (age < 30) AS stockout_rate_30d,
       (SELECT coalesce(sum(lost_sales_30d), 0) FROM lost_sales_estimate) AS lost_sales_30d,
       coalesce(sum(closing_stock * cost_price) FILTER (age = 0), 0) AS inventory_value,
       count(DISTINCT product_id) FILTER (age = 0 AND days_of_inventory < 3 - 1e-9)
           AS products_at_risk
FROM (SELECT *, max(date) OVER () - date AS age FROM feature_table_build)
