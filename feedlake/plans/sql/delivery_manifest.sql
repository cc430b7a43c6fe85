WITH f AS (SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS name FROM feed_files WHERE length > 0),
     k AS (SELECT *, regexp_replace(name, '\.zip$', '') AS key FROM f),
     d AS (SELECT *, CASE WHEN regexp_matches(key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                          THEN try_cast(key AS DATE) END AS day FROM k),
     c AS (SELECT *, CASE WHEN name LIKE '%.zip' AND day IS NOT NULL THEN 'daily'
                          WHEN name IN ('customers.zip', 'products.zip', 'sellers.zip', 'geolocation.zip',
                                        'product_category_name_translation.zip') THEN 'snapshot'
                          ELSE 'other' END AS kind FROM d)
SELECT path AS archive_path, key AS delivery_key, kind,
       CASE WHEN kind = 'daily' THEN day END AS feed_date,
       CASE WHEN kind <> 'other' THEN 'brazilian-ecommerce-' || key || '.zip' END AS download_name,
       CASE WHEN kind <> 'other' THEN 'application/zip' END AS content_type,
       length AS content_length
FROM c
