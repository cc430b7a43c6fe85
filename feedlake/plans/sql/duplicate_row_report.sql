SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS n_distinct_rows,
       (SELECT count(DISTINCT customer_id) FROM buyers) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM buyers) WHERE customer_id IS NOT NULL
                             GROUP BY customer_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n_distinct_rows,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS n_distinct_rows,
       (SELECT count(DISTINCT order_id) FROM order_lines) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS n_distinct_rows,
       (SELECT count(DISTINCT order_id) FROM payments) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM payments) WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_distinct_rows,
       (SELECT count(DISTINCT review_id) FROM reviews) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM reviews) WHERE review_id IS NOT NULL
                             GROUP BY review_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS n_distinct_rows,
       (SELECT count(DISTINCT product_id) FROM products) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL
                             GROUP BY product_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS n_distinct_rows,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) WHERE seller_id IS NOT NULL
                             GROUP BY seller_id HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS n_distinct_rows,
       (SELECT count(DISTINCT zip_prefix) FROM geolocation) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT zip_prefix FROM (SELECT DISTINCT * FROM geolocation) WHERE zip_prefix IS NOT NULL
                             GROUP BY zip_prefix HAVING count(*) >= 2)) AS n_conflicting_first
UNION ALL
SELECT 'category_names' AS table_name, (SELECT count(*) FROM category_names) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS n_distinct_rows,
       (SELECT count(DISTINCT category) FROM category_names) AS n_distinct_first,
       (SELECT count(*) FROM (SELECT category FROM (SELECT DISTINCT * FROM category_names) WHERE category IS NOT NULL
                             GROUP BY category HAVING count(*) >= 2)) AS n_conflicting_first
