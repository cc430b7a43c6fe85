WITH op AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
