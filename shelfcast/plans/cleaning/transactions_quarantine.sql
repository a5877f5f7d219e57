-- The rows that cleaning drops.
SELECT transaction_id, date, store_id, product_id, quantity, selling_price, reason
FROM screened_transactions WHERE reason IS NOT NULL
