-- What the ledger refers to without a match.
WITH misses(missing_from, missing_key, date) AS (
    SELECT 'stores', store_id, date FROM ledger_audit ANTI JOIN stores_clean USING (store_id)
    UNION ALL
    SELECT 'products', product_id, date
    FROM ledger_audit ANTI JOIN products_clean USING (product_id)
    UNION ALL
    SELECT 'external_factors', city, date
    FROM ledger_audit JOIN stores_clean USING (store_id)
    ANTI JOIN weather_readings USING (date, city)
    WHERE city IS NOT NULL
)
SELECT missing_from, missing_key, count(*) AS n_rows,
       min(date) AS first_date, max(date) AS last_date
FROM misses GROUP BY ALL
