-- Today's plan with each row's category, stock-level risk score and tier.
SELECT plan.*, category, risk_score,
       CASE WHEN risk_score >= 0.7 THEN 'HIGH' WHEN risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_tier
FROM baseline_reorder_plan AS plan
JOIN scored_ledger USING (store_id, product_id)
LEFT JOIN products_clean USING (product_id)
WHERE date = (SELECT max(date) FROM inventory)
