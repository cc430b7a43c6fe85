WITH o AS (SELECT order_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines),
     s AS (SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, l.seller_id,
                  sum(l.price) AS revenue
           FROM l JOIN o ON l.order_id = o.order_id
           WHERE o.status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2),
     t AS (SELECT month, sum(revenue) AS total, sum(revenue * revenue) AS sq,
                  count(*) FILTER (WHERE revenue > 0) AS n_sellers
           FROM s GROUP BY month),
     top AS (SELECT month, seller_id, revenue,
                    row_number() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id) AS rn
             FROM s)
SELECT t.month, t.n_sellers, top.seller_id AS top_seller_id, top.revenue / t.total AS top_share,
       t.sq / (t.total * t.total) AS hhi
FROM t JOIN top ON top.month = t.month AND top.rn = 1
