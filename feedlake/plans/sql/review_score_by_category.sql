WITH c AS (SELECT DISTINCT l.order_id, p.category
           FROM (SELECT DISTINCT * FROM order_lines) l
           LEFT JOIN products p ON p.product_id = l.product_id)
SELECT c.category, count(*) AS n_reviews, avg(r.score) AS avg_score,
       avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM (SELECT DISTINCT * FROM reviews) r JOIN c ON c.order_id = r.order_id
GROUP BY c.category
