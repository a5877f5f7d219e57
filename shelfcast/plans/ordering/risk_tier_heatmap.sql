-- Products per risk tier and units to order.
SELECT store_id, category, count(*) FILTER (risk_tier = 'HIGH') AS n_high,
       count(*) FILTER (risk_tier = 'MEDIUM') AS n_medium,
       count(*) FILTER (risk_tier = 'LOW') AS n_low,
       coalesce(sum(reorder_qty), 0)::BIGINT AS reorder_units
FROM scored_plan WHERE category IS NOT NULL GROUP BY store_id, category
