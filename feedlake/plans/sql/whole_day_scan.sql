WITH d AS (SELECT max(purchased_at::DATE) AS feed_date FROM shop_orders),
     o AS (SELECT * FROM shop_orders JOIN d ON purchased_at::DATE = feed_date),
     k AS (SELECT DISTINCT order_id, feed_date FROM o),
     u AS (SELECT 'shop_orders' AS table_name, * FROM o
           UNION ALL BY NAME SELECT 'order_lines' AS table_name, * FROM order_lines JOIN k USING (order_id)
           UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM payments JOIN k USING (order_id)
           UNION ALL BY NAME SELECT 'reviews' AS table_name, * FROM reviews JOIN k USING (order_id))
SELECT table_name, feed_date, order_id, customer_id, order_status, purchased_at, approved_at, carrier_at, delivered_at,
       estimated_delivery, line_no, product_id, seller_id, shipping_limit_at, price, freight_value, payment_seq,
       payment_type, installments, payment_value, review_id, score, comment_title, comment_text, created_at, answered_at
FROM u
