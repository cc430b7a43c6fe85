WITH d AS (SELECT order_id, CAST(min(purchased_at) AS DATE) AS feed_date
           FROM shop_orders GROUP BY order_id)
SELECT l.*, d.feed_date FROM order_lines l JOIN d ON d.order_id = l.order_id
