WITH d AS (SELECT order_id, strftime(CAST(min(purchased_at) AS DATE), '%Y-%m-%d') AS k
           FROM shop_orders GROUP BY order_id)
SELECT d.k AS delivery_key, 'orders.csv' AS entry_name, count(*) AS n_rows
FROM shop_orders o JOIN d ON d.order_id = o.order_id GROUP BY 1
UNION ALL
SELECT d.k, 'order_items.csv', count(*)
FROM order_lines l JOIN d ON d.order_id = l.order_id GROUP BY 1
