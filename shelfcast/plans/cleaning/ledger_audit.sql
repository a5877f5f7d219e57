-- One ledger row per day, store and product, checked against its own arithmetic.
SELECT date, store_id, product_id, opening AS opening_stock, received AS received_stock, sold,
       closing AS closing_stock, reorder_lvl, lead_days,
       if(opening::BIGINT + received - sold < 0, 0, opening::BIGINT + received - sold)
           AS expected_closing,
       if(closing = expected_closing, 0, 1) AS is_inventory_mismatch,
       if(closing = 0, 1, 0) AS stockout_flag
FROM trimmed_ledger
QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY store, product) = 1
