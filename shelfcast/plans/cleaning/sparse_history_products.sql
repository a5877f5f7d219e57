-- Days with a sale for every product that is listed, stocked or sold.
SELECT product_id, count(DISTINCT date) AS sale_days, (sale_days < 14)::INT AS is_sparse_history
FROM (
    SELECT product_id FROM products_clean
    UNION SELECT product_id FROM trimmed_ledger
    UNION SELECT product_id FROM transactions_clean
)
LEFT JOIN transactions_clean USING (product_id)
GROUP BY product_id
