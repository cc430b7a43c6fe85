WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status, max(delivered_at) AS delivered_at,
                  min(estimated_delivery) AS estimated_delivery
           FROM shop_orders GROUP BY order_id)
SELECT b.state, count(*) AS n_orders,
       avg((epoch_us(o.delivered_at) - epoch_us(o.purchased_at)) / 86400000000.0) AS avg_days,
       avg(CASE WHEN CAST(o.delivered_at AS DATE) > o.estimated_delivery THEN 1.0 ELSE 0.0 END) AS late_share
FROM o JOIN buyers b ON b.customer_id = o.customer_id
WHERE o.status = 'delivered' AND o.delivered_at IS NOT NULL
GROUP BY b.state
