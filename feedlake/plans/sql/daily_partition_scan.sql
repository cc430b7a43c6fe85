SELECT *, CAST(purchased_at AS DATE) AS feed_date FROM shop_orders
WHERE CAST(purchased_at AS DATE) = DATE '2022-06-01'
