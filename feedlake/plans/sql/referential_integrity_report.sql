SELECT 'shop_orders.customer_id->buyers.customer_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS n_orphan_values
FROM shop_orders WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_lines.order_id->shop_orders.order_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_values
FROM order_lines WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_lines.product_id->products.product_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS n_orphan_values
FROM order_lines WHERE product_id IS NOT NULL
UNION ALL
SELECT 'order_lines.seller_id->sellers.seller_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT seller_id) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS n_orphan_values
FROM order_lines WHERE seller_id IS NOT NULL
UNION ALL
SELECT 'payments.order_id->shop_orders.order_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_values
FROM payments WHERE order_id IS NOT NULL
UNION ALL
SELECT 'reviews.order_id->shop_orders.order_id' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS n_orphan_values
FROM reviews WHERE order_id IS NOT NULL
UNION ALL
SELECT 'products.category->category_names.category' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE category NOT IN (SELECT category FROM category_names WHERE category IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT category) FILTER (WHERE category NOT IN (SELECT category FROM category_names WHERE category IS NOT NULL)) AS n_orphan_values
FROM products WHERE category IS NOT NULL
UNION ALL
SELECT 'buyers.zip_prefix->geolocation.zip_prefix' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT zip_prefix) FILTER (WHERE zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS n_orphan_values
FROM buyers WHERE zip_prefix IS NOT NULL
UNION ALL
SELECT 'sellers.zip_prefix->geolocation.zip_prefix' AS relation,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT zip_prefix) FILTER (WHERE zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS n_orphan_values
FROM sellers WHERE zip_prefix IS NOT NULL
