-- The coming week's stock, carried forward day by day.
WITH RECURSIVE days AS (
    SELECT store_id, product_id, current_stock, due_in AS k,
           coalesce(sum(quantity), 0)::BIGINT AS received,
           due_in * forecast_7day // 7 - (due_in - 1) * forecast_7day // 7 AS demand
    FROM (SELECT *, unnest(range(1, 8)) AS due_in FROM baseline_reorder_plan)
    LEFT JOIN open_orders USING (store_id, product_id, due_in)
    GROUP BY store_id, product_id, current_stock, due_in, forecast_7day
), rolled AS (
    SELECT *, greatest(current_stock, 0)::BIGINT AS opening FROM days WHERE k = 1
    UNION ALL
    SELECT days.*, greatest(rolled.opening + rolled.received - rolled.demand, 0)
    FROM rolled JOIN days ON days.store_id = rolled.store_id
                         AND days.product_id = rolled.product_id AND days.k = rolled.k + 1
)
SELECT store_id, product_id, (SELECT max(date) FROM inventory) + k::INT AS date,
       opening, received, demand, least(demand, opening + received) AS sold,
       opening + received - sold AS closing, demand - sold AS unmet
FROM rolled
