SELECT installments, count(*) AS n_payments, avg(payment_value) AS avg_value,
       sum(payment_value) AS total_value
FROM payments WHERE payment_type = 'credit_card' GROUP BY installments
