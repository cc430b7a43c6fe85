WITH o AS (SELECT order_id, max(lower(trim(order_status))) AS status, max(delivered_at) AS delivered_at,
                  min(estimated_delivery) AS estimated_delivery
           FROM shop_orders GROUP BY order_id),
     l AS (SELECT DISTINCT * FROM order_lines),
     base AS (SELECT seller_id, count(*) AS n_lines, sum(price) AS revenue,
                     sum(coalesce(freight_value, 0)) AS freight FROM l GROUP BY 1),
     so AS (SELECT DISTINCT l.seller_id, l.order_id FROM l JOIN o ON o.order_id = l.order_id),
     po AS (SELECT so.seller_id, count(*) AS n_orders,
                   avg(CASE WHEN o.status = 'delivered' AND o.delivered_at IS NOT NULL
                            THEN CASE WHEN CAST(o.delivered_at AS DATE) > o.estimated_delivery THEN 1.0 ELSE 0.0 END
                       END) AS late_share
            FROM so JOIN o ON o.order_id = so.order_id GROUP BY 1),
     sc AS (SELECT so.seller_id, avg(r.score) AS avg_score
            FROM so JOIN (SELECT DISTINCT * FROM reviews) r ON r.order_id = so.order_id GROUP BY 1)
SELECT base.seller_id, coalesce(po.n_orders, 0) AS n_orders, base.n_lines, base.revenue, base.freight,
       sc.avg_score, po.late_share
FROM base LEFT JOIN po USING (seller_id) LEFT JOIN sc USING (seller_id)
