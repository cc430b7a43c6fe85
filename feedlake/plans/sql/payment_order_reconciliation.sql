WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
     i AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS items_total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
     p AS (SELECT order_id, sum(payment_value) AS paid_total FROM payments GROUP BY 1),
     t AS (SELECT ids.order_id, coalesce(i.items_total, 0) AS items_total,
                  coalesce(p.paid_total, 0) AS paid_total
           FROM ids LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, items_total, paid_total, paid_total - items_total AS difference
FROM t WHERE abs(paid_total - items_total) > 0.01
