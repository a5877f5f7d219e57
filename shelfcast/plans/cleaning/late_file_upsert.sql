-- The daily totals that gain a sale from the till exports.
WITH unseen AS (
    SELECT * FROM pos_csv_parse
    WHERE status = 'ok' AND transaction_id IS NOT NULL
      AND transaction_id NOT IN (SELECT transaction_id FROM pos_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
), merged AS (
    SELECT *, false AS is_new FROM transactions_clean
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM unseen
    WHERE coalesce(quantity, 0) >= 0
      AND date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT date, store_id, product_id, count(*) AS n_sales,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold,
       coalesce(sum(quantity * selling_price), 0) AS revenue,
       avg(selling_price) AS avg_selling_price, avg(discount_pct) AS avg_discount_pct,
       max(promotion_flag) AS promotion_flag, count(*) FILTER (is_new) AS n_new_sales,
       if(bool_and(is_new), 'inserted', 'updated') AS change_type
FROM merged GROUP BY date, store_id, product_id HAVING bool_or(is_new)
