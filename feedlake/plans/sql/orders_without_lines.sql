SELECT order_id, max(lower(trim(order_status))) AS order_status, min(purchased_at) AS purchased_at
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
GROUP BY order_id
