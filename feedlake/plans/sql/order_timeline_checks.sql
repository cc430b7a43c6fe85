WITH f AS (
  SELECT order_id,
         bool_or(coalesce(approved_at < purchased_at, false)) AS approved_before_purchase,
         bool_or(coalesce(carrier_at < approved_at, false)) AS carrier_before_approval,
         bool_or(coalesce(delivered_at < carrier_at, false)) AS delivered_before_carrier,
         bool_or(delivered_at IS NOT NULL AND carrier_at IS NULL) AS delivered_without_carrier,
         bool_or(lower(trim(order_status)) = 'delivered' AND delivered_at IS NULL) AS delivered_without_date,
         bool_or(delivered_at IS NOT NULL AND lower(trim(order_status)) <> 'delivered') AS date_without_delivered,
         bool_or(coalesce(estimated_delivery < CAST(purchased_at AS DATE), false)) AS estimate_before_purchase
  FROM shop_orders GROUP BY order_id)
SELECT 'approved_before_purchase' AS check_name, count(*) FILTER (WHERE approved_before_purchase) AS n_orders FROM f
UNION ALL SELECT 'carrier_before_approval', count(*) FILTER (WHERE carrier_before_approval) FROM f
UNION ALL SELECT 'delivered_before_carrier', count(*) FILTER (WHERE delivered_before_carrier) FROM f
UNION ALL SELECT 'delivered_without_carrier', count(*) FILTER (WHERE delivered_without_carrier) FROM f
UNION ALL SELECT 'delivered_without_date', count(*) FILTER (WHERE delivered_without_date) FROM f
UNION ALL SELECT 'date_without_delivered', count(*) FILTER (WHERE date_without_delivered) FROM f
UNION ALL SELECT 'estimate_before_purchase', count(*) FILTER (WHERE estimate_before_purchase) FROM f
