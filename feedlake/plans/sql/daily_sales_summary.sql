WITH o AS (SELECT order_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(o.purchased_at AS DATE) AS day,
       count(DISTINCT o.order_id) AS n_orders,
       count(l.order_id) AS n_lines,
       coalesce(sum(l.price), 0) AS items_value,
       coalesce(sum(coalesce(l.freight_value, 0)), 0) AS freight_value
FROM o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.status NOT IN ('canceled', 'unavailable')
GROUP BY 1
