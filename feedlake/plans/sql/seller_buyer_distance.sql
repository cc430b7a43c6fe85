WITH g AS (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng
           FROM (SELECT DISTINCT * FROM geolocation)
           WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -75 AND -33
           GROUP BY zip_prefix),
     s AS (SELECT s.seller_id, s.state, g.lat, g.lng FROM sellers s JOIN g USING (zip_prefix)),
     b AS (SELECT b.customer_id, b.state, g.lat, g.lng FROM buyers b JOIN g USING (zip_prefix)),
     c AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
     x AS (SELECT s.state AS seller_state, b.state AS buyer_state,
                  radians(s.lat) AS p1, radians(b.lat) AS p2, radians(b.lng) - radians(s.lng) AS dl
           FROM (SELECT DISTINCT * FROM order_lines) l
           JOIN s ON s.seller_id = l.seller_id
           JOIN c ON c.order_id = l.order_id
           JOIN b ON b.customer_id = c.customer_id)
SELECT seller_state, buyer_state, count(*) AS n_lines,
       avg(2 * 6371.0 * asin(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS avg_km
FROM x GROUP BY 1, 2
