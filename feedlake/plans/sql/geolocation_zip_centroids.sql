WITH k AS (SELECT * FROM (SELECT DISTINCT * FROM geolocation)
           WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -75 AND -33),
     p AS (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng, count(*) AS n_points
           FROM (SELECT DISTINCT zip_prefix, lat, lng FROM k) GROUP BY 1),
     n AS (SELECT zip_prefix, trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')) AS city, state FROM k),
     c AS (SELECT zip_prefix, city, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) AS rn
           FROM n GROUP BY 1, 2),
     s AS (SELECT zip_prefix, state, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) AS rn
           FROM n GROUP BY 1, 2)
SELECT p.zip_prefix, p.lat, p.lng, p.n_points, c.city, s.state
FROM p JOIN c ON c.zip_prefix = p.zip_prefix AND c.rn = 1 JOIN s ON s.zip_prefix = p.zip_prefix AND s.rn = 1
