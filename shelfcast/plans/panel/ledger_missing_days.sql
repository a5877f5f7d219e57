-- The days between consecutive rows of a series.
SELECT store_id, product_id, date + 1 AS gap_start,
       lead(date) OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS gap_end,
       (gap_end - date)::INT AS n_days
FROM ledger_audit QUALIFY n_days > 0
