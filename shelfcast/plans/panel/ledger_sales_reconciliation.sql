-- The keys on which the ledger and the tills disagree.
SELECT date, store_id, product_id, sold::BIGINT AS ledger_sold,
       coalesce(quantity_sold, 0)::BIGINT AS pos_sold, ledger_sold - pos_sold AS difference,
       CASE WHEN stockout_flag IS NULL THEN 'no_ledger_row'
            WHEN sold IS NULL THEN 'ledger_unknown'
            WHEN n_sales IS NULL AND sold <> 0 THEN 'no_sales'
            WHEN difference <> 0 THEN 'differs' END AS issue
FROM ledger_audit FULL JOIN daily_sales_rollup USING (date, store_id, product_id)
WHERE issue IS NOT NULL
