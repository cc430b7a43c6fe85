SELECT payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
       sum(payment_value) AS total_value,
       sum(payment_value) / (SELECT sum(payment_value) FROM payments) AS value_share
FROM payments GROUP BY payment_type
