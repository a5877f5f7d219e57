-- The 20 series that lost the most recently.
SELECT (row_number() OVER (ORDER BY round(lost_sales_30d, 4) DESC, store_id, product_id))::INT
           AS place,
       store_id, product_id, city, category, lost_sales_30d,
       100 * lost_sales_30d / (SELECT nullif(sum(lost_sales_30d), 0) FROM lost_sales_estimate)
           AS share_pct
FROM lost_sales_estimate
LEFT JOIN stores_clean USING (store_id)
LEFT JOIN products_clean USING (product_id)
WHERE lost_sales_30d > 0 QUALIFY place <= 20
