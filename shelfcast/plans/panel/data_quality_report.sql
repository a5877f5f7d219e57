-- Ten counts of faults, each out of the rows that could have it.
WITH counts(check_name, n_found, n_total) AS (
    SELECT 'duplicate_transactions', count(*) FILTER (reason = 'duplicate'), count(*)
    FROM screened_transactions
    UNION ALL
    SELECT 'negative_quantities', count(*) FILTER (reason = 'negative_quantity'),
           count(DISTINCT transaction_id)
    FROM screened_transactions
    UNION ALL
    SELECT 'missing_keys', count(*) FILTER (reason = 'missing_key'), count(DISTINCT transaction_id)
    FROM screened_transactions
    UNION ALL
    SELECT 'raw_categories', count(DISTINCT category), count(*) FROM products
    UNION ALL
    SELECT 'clean_categories', count(DISTINCT category), count(*) FROM products_clean
    UNION ALL
    SELECT 'missing_temperatures', count(*) FILTER (is_imputed_temp = 1), count(*)
    FROM weather_gap_fill
    UNION ALL
    SELECT 'sparse_products', count(*) FILTER (is_sparse_history = 1), count(*)
    FROM sparse_history_products
    UNION ALL
    SELECT 'inventory_mismatches', count(*) FILTER (is_inventory_mismatch = 1), count(*)
    FROM master_table_build
    UNION ALL
    SELECT 'stockout_rows', count(*) FILTER (stockout_flag = 1), count(*) FROM master_table_build
    UNION ALL
    SELECT 'censored_rows', count(*) FILTER (is_censored = 1), count(*) FROM master_table_build
)
SELECT *, n_found / nullif(n_total, 0) AS rate FROM counts
