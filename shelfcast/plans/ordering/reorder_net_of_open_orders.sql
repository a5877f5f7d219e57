-- Today's orders less the stock on its way.
SELECT store_id, product_id, current_stock, recommended_stock,
       coalesce(sum(quantity) FILTER (due_in > 0 OR due_in IS NULL), 0)::BIGINT AS incoming_stock,
       coalesce(sum(quantity) FILTER (due_in <= 0), 0)::BIGINT AS overdue_stock,
       if(recommended_stock < current_stock + incoming_stock, 0,
          recommended_stock - current_stock - incoming_stock) AS reorder_qty
FROM baseline_reorder_plan LEFT JOIN open_orders USING (store_id, product_id)
GROUP BY store_id, product_id, current_stock, recommended_stock
