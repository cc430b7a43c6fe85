WITH o AS (SELECT order_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, p.category,
       count(DISTINCT l.order_id) AS n_orders, count(*) AS n_lines, sum(l.price) AS revenue
FROM l JOIN o ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE o.status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
