WITH o AS (SELECT order_id, min(purchased_at) AS purchased_at, max(delivered_at) AS delivered_at,
                  min(estimated_delivery) AS estimated_delivery
           FROM shop_orders GROUP BY order_id),
     s AS (SELECT DISTINCT l.order_id, l.seller_id, o.purchased_at, o.delivered_at,
                  CAST(o.delivered_at AS DATE) > o.estimated_delivery AS is_late
           FROM order_lines l JOIN o USING (order_id)),
     h AS (SELECT a.order_id, a.seller_id, count(*) FILTER (b.purchased_at < a.purchased_at) AS prior_orders,
                  count(*) FILTER (b.delivered_at < a.purchased_at) AS prior_delivered,
                  count(*) FILTER (b.delivered_at < a.purchased_at AND b.is_late) AS prior_late
           FROM s a JOIN s b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id GROUP BY ALL),
     r AS (SELECT a.order_id, a.seller_id, avg(v.score) AS prior_avg_score
           FROM s a JOIN s b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id
           JOIN (SELECT DISTINCT * FROM reviews) v ON v.order_id = b.order_id AND v.answered_at < a.purchased_at
           GROUP BY ALL)
SELECT s.order_id, s.seller_id, s.purchased_at, coalesce(h.prior_orders, 0) AS prior_orders,
       coalesce(h.prior_delivered, 0) AS prior_delivered,
       CASE WHEN h.prior_delivered > 0 THEN h.prior_late / h.prior_delivered END AS prior_late_share, r.prior_avg_score
FROM s LEFT JOIN h USING (order_id, seller_id) LEFT JOIN r USING (order_id, seller_id)
