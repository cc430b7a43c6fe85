WITH o AS (SELECT order_id, max(customer_id) AS customer_id, max(lower(trim(order_status))) AS order_status,
                  min(purchased_at) AS purchased_at, max(delivered_at) AS delivered_at,
                  min(estimated_delivery) AS estimated_delivery
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT d.order_id, count(*) AS n_lines, count(DISTINCT d.seller_id) AS n_sellers,
                  sum(d.price) AS items_value, sum(coalesce(d.freight_value, 0)) AS freight_value,
                  list_sort(list(DISTINCT p.category) FILTER (p.category IS NOT NULL)) AS categories
           FROM (SELECT DISTINCT * FROM order_lines) d LEFT JOIN products p USING (product_id) GROUP BY 1),
     p AS (SELECT order_id, sum(payment_value) AS paid_value, list_sort(list(DISTINCT payment_type)) AS payment_types
           FROM payments GROUP BY 1),
     r AS (SELECT order_id, avg(score) AS avg_score FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1)
SELECT o.order_id, o.customer_id, b.customer_unique_id, b.state, o.order_status, o.purchased_at, o.delivered_at,
       o.estimated_delivery, coalesce(l.n_lines, 0) AS n_lines, coalesce(l.n_sellers, 0) AS n_sellers,
       coalesce(l.items_value, 0) AS items_value, coalesce(l.freight_value, 0) AS freight_value,
       coalesce(l.categories, []) AS categories, coalesce(p.paid_value, 0) AS paid_value,
       coalesce(p.payment_types, []) AS payment_types, r.avg_score,
       CAST(o.delivered_at AS DATE) > o.estimated_delivery AS is_late
FROM o LEFT JOIN buyers b USING (customer_id) LEFT JOIN l USING (order_id)
LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
