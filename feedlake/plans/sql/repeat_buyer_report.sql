WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(purchased_at) AS purchased_at
           FROM shop_orders GROUP BY order_id),
     v AS (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT b.customer_unique_id, count(*) AS n_orders, min(o.purchased_at) AS first_purchase,
       max(o.purchased_at) AS last_purchase, coalesce(sum(v.value), 0) AS items_value
FROM o JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN v ON v.order_id = o.order_id
GROUP BY 1 HAVING count(*) >= 2
