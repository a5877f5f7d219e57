-- Clean sales per day, store and product.
SELECT date, store_id, product_id, count(*) AS n_sales,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold,
       coalesce(sum(quantity * selling_price), 0) AS revenue,
       avg(selling_price) AS avg_selling_price, avg(discount_pct) AS avg_discount_pct,
       max(promotion_flag) AS promotion_flag
FROM transactions_clean GROUP BY ALL
