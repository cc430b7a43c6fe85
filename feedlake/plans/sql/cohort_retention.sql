WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(purchased_at) AS purchased_at,
                  max(lower(trim(order_status))) AS status
           FROM shop_orders GROUP BY order_id),
     a AS (SELECT DISTINCT b.customer_unique_id AS person,
                  CAST(date_trunc('month', o.purchased_at) AS DATE) AS month
           FROM o JOIN buyers b ON b.customer_id = o.customer_id
           WHERE o.status NOT IN ('canceled', 'unavailable')),
     f AS (SELECT person, min(month) AS cohort_month FROM a GROUP BY 1),
     z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_active, z.cohort_size, count(*) / z.cohort_size AS retention
FROM a JOIN f USING (person) JOIN z USING (cohort_month)
GROUP BY f.cohort_month, 2, z.cohort_size
