-- Each store's five most urgent high-risk products.
SELECT store_id,
       (row_number() OVER (
           PARTITION BY store_id ORDER BY risk_score DESC, reorder_qty DESC NULLS LAST, product_id
       ))::INT AS place,
       product_id, risk_score, current_stock, forecast_7day, reorder_qty,
       'Raise replenishment order today.' AS manager_action
FROM scored_plan WHERE risk_tier = 'HIGH' QUALIFY place <= 5
