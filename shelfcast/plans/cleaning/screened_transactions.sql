-- Every raw sale row with the reason, if any, for which cleaning drops it.
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY logged_at) > 1 THEN 'duplicate'
    WHEN quantity < 0 THEN 'negative_quantity'
    WHEN date IS NULL OR store_id IS NULL OR product_id IS NULL THEN 'missing_key'
END AS reason
FROM pos_transactions
