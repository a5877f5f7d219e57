-- Calendar fields, the price move and the discount off list price.
WITH priced AS (
    SELECT *, (mrp - avg_selling_price) / nullif(mrp, 0) AS off_list,
           avg_selling_price
               - lag(avg_selling_price) OVER (PARTITION BY store_id, product_id ORDER BY date)
               AS price_move
    FROM master_table_build
)
SELECT date, store_id, product_id, isodow(date)::INT - 1 AS day_of_week,
       (isodow(date) >= 6)::INT AS weekend_flag, month(date)::INT AS month,
       week(date)::INT AS week_no, if(festival = 1, 1, 0) AS festival_flag,
       if(abs(price_move) < 1e-9, 0, price_move) AS price_change,
       if(off_list < 1e-9, 0, off_list) AS discount_pct
FROM priced
