-- The sales that cleaning keeps.
SELECT * EXCLUDE (logged_at, reason)
         REPLACE (strip(store_id) AS store_id, strip(product_id) AS product_id)
FROM screened_transactions WHERE reason IS NULL
