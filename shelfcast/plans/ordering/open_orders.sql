-- The orders placed but not delivered by the latest date, and in how many days each is due.
SELECT strip(store_id) AS store_id, strip(product_id) AS product_id, quantity,
       due_date - today AS due_in
FROM (SELECT *, (SELECT max(date) FROM inventory) AS today FROM purchase_orders)
WHERE quantity > 0 AND order_date <= today AND (received_date IS NULL OR received_date > today)
