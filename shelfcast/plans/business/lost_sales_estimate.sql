-- What each series lost to stock-outs.
SELECT store_id, product_id, count(*) AS n_days,
       count(*) FILTER (is_censored = 1) AS censored_days, sum(lost) AS lost_units,
       coalesce(sum(lost * avg_selling_price), 0) AS lost_sales,
       coalesce(sum(lost * avg_selling_price)
                FILTER (date > (SELECT max(date) - 30 FROM inventory)), 0) AS lost_sales_30d
FROM (SELECT *, corrected_demand - quantity_sold AS lost FROM master_table_build)
GROUP BY store_id, product_id
