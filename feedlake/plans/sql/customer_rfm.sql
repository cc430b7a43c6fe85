WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     v AS (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT b.customer_unique_id,
       CAST(DATE '2023-01-20' - CAST(max(o.purchased_at) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS frequency, coalesce(sum(v.value), 0) AS monetary
FROM o JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN v ON v.order_id = o.order_id
WHERE o.status NOT IN ('canceled', 'unavailable')
GROUP BY 1
