SELECT CAST(purchased_at AS DATE) AS feed_date, count(*) AS n_rows FROM shop_orders GROUP BY 1
