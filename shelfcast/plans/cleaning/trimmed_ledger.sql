-- The raw ledger with its ids trimmed beside those as written.
SELECT *, strip(store) AS store_id, strip(product) AS product_id FROM inventory
