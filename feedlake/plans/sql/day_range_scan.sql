SELECT *, CAST(purchased_at AS DATE) AS feed_date FROM shop_orders
WHERE CAST(purchased_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
