SELECT DISTINCT strftime(CAST(purchased_at AS DATE), '%Y-%m-%d') AS delivery_key, 'daily' AS kind,
       CAST(purchased_at AS DATE) AS feed_date,
       'brazilian-ecommerce-' || strftime(CAST(purchased_at AS DATE), '%Y-%m-%d') || '.zip' AS download_name,
       'application/zip' AS content_type
FROM shop_orders
UNION ALL
SELECT k, 'snapshot', CAST(NULL AS DATE), 'brazilian-ecommerce-' || k || '.zip', 'application/zip'
FROM (VALUES ('customers'), ('products'), ('sellers'), ('geolocation'),
             ('product_category_name_translation')) AS v(k)
