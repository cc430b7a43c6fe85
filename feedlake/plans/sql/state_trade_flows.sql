WITH o AS (SELECT order_id, min(customer_id) AS customer_id,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT s.state AS seller_state, b.state AS buyer_state,
       count(DISTINCT l.order_id) AS n_orders, sum(l.price) AS revenue
FROM l JOIN o ON l.order_id = o.order_id
JOIN sellers s ON s.seller_id = l.seller_id
JOIN buyers b ON b.customer_id = o.customer_id
WHERE o.status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
