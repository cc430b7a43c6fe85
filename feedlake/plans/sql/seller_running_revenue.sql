WITH o AS (SELECT order_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines),
     m AS (SELECT l.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month,
                  sum(l.price) AS revenue
           FROM l JOIN o ON l.order_id = o.order_id
           WHERE o.status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2)
SELECT seller_id, month, revenue,
       sum(revenue) OVER (PARTITION BY seller_id ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m
