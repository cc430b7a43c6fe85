WITH o AS (SELECT order_id, max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines),
     r AS (SELECT l.product_id, sum(l.price) AS revenue, count(*) AS n_lines
           FROM l JOIN o ON l.order_id = o.order_id
           WHERE o.status NOT IN ('canceled', 'unavailable') GROUP BY 1),
     ranked AS (SELECT p.category, r.product_id, r.revenue, r.n_lines,
                       row_number() OVER (PARTITION BY p.category
                                          ORDER BY r.revenue DESC, r.product_id) AS rank
                FROM r JOIN products p ON p.product_id = r.product_id
                WHERE p.category IS NOT NULL)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, n_lines
FROM ranked WHERE rank <= 5
