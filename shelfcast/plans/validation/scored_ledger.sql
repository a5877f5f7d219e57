-- Each ledger row's stock-level risk score, and whether a stock-out follows within seven rows.
SELECT date, store_id, product_id,
       if(count(*) OVER ahead = 7, max(stockout_flag) OVER ahead, NULL) AS label,
       coalesce(greatest(reorder_lvl, 0)
           / nullif(greatest(reorder_lvl, 0)::BIGINT + greatest(closing_stock, 0), 0), 1)
           AS risk_score
FROM ledger_audit
WINDOW ahead AS (PARTITION BY store_id, product_id ORDER BY date
                 ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
