SELECT city AS raw_city,
       trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')) AS normalized_city,
       count(*) AS n_rows
FROM (SELECT city FROM buyers UNION ALL SELECT city FROM sellers UNION ALL SELECT city FROM geolocation)
WHERE city IS NOT NULL
GROUP BY city
