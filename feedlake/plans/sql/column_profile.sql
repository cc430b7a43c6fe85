SELECT 'buyers' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_unique_id) AS n_null, count(DISTINCT customer_unique_id) AS n_distinct FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'zip_prefix' AS column_name, count(*) AS n_rows, count(*) - count(zip_prefix) AS n_null, count(DISTINCT zip_prefix) AS n_distinct FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) - count(city) AS n_null, count(DISTINCT city) AS n_distinct FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'state' AS column_name, count(*) AS n_rows, count(*) - count(state) AS n_null, count(DISTINCT state) AS n_distinct FROM buyers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS n_rows, count(*) - count(order_status) AS n_null, count(DISTINCT order_status) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'purchased_at' AS column_name, count(*) AS n_rows, count(*) - count(purchased_at) AS n_null, count(DISTINCT purchased_at) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'approved_at' AS column_name, count(*) AS n_rows, count(*) - count(approved_at) AS n_null, count(DISTINCT approved_at) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'carrier_at' AS column_name, count(*) AS n_rows, count(*) - count(carrier_at) AS n_null, count(DISTINCT carrier_at) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'delivered_at' AS column_name, count(*) AS n_rows, count(*) - count(delivered_at) AS n_null, count(DISTINCT delivered_at) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'estimated_delivery' AS column_name, count(*) AS n_rows, count(*) - count(estimated_delivery) AS n_null, count(DISTINCT estimated_delivery) AS n_distinct FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_no' AS column_name, count(*) AS n_rows, count(*) - count(line_no) AS n_null, count(DISTINCT line_no) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null, count(DISTINCT product_id) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, count(*) AS n_rows, count(*) - count(seller_id) AS n_null, count(DISTINCT seller_id) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_at' AS column_name, count(*) AS n_rows, count(*) - count(shipping_limit_at) AS n_null, count(DISTINCT shipping_limit_at) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'price' AS column_name, count(*) AS n_rows, count(*) - count(price) AS n_null, count(DISTINCT price) AS n_distinct FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, count(*) AS n_rows, count(*) - count(freight_value) AS n_null, count(DISTINCT freight_value) AS n_distinct FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_seq' AS column_name, count(*) AS n_rows, count(*) - count(payment_seq) AS n_null, count(DISTINCT payment_seq) AS n_distinct FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, count(*) AS n_rows, count(*) - count(payment_type) AS n_null, count(DISTINCT payment_type) AS n_distinct FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'installments' AS column_name, count(*) AS n_rows, count(*) - count(installments) AS n_null, count(DISTINCT installments) AS n_distinct FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, count(*) AS n_rows, count(*) - count(payment_value) AS n_null, count(DISTINCT payment_value) AS n_distinct FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, count(*) AS n_rows, count(*) - count(review_id) AS n_null, count(DISTINCT review_id) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'score' AS column_name, count(*) AS n_rows, count(*) - count(score) AS n_null, count(DISTINCT score) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'comment_title' AS column_name, count(*) AS n_rows, count(*) - count(comment_title) AS n_null, count(DISTINCT comment_title) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'comment_text' AS column_name, count(*) AS n_rows, count(*) - count(comment_text) AS n_null, count(DISTINCT comment_text) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'created_at' AS column_name, count(*) AS n_rows, count(*) - count(created_at) AS n_null, count(DISTINCT created_at) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'answered_at' AS column_name, count(*) AS n_rows, count(*) - count(answered_at) AS n_null, count(DISTINCT answered_at) AS n_distinct FROM reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null, count(DISTINCT product_id) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_null, count(DISTINCT category) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'name_length' AS column_name, count(*) AS n_rows, count(*) - count(name_length) AS n_null, count(DISTINCT name_length) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_length' AS column_name, count(*) AS n_rows, count(*) - count(description_length) AS n_null, count(DISTINCT description_length) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'photos' AS column_name, count(*) AS n_rows, count(*) - count(photos) AS n_null, count(DISTINCT photos) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'weight_g' AS column_name, count(*) AS n_rows, count(*) - count(weight_g) AS n_null, count(DISTINCT weight_g) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'length_cm' AS column_name, count(*) AS n_rows, count(*) - count(length_cm) AS n_null, count(DISTINCT length_cm) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'height_cm' AS column_name, count(*) AS n_rows, count(*) - count(height_cm) AS n_null, count(DISTINCT height_cm) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'width_cm' AS column_name, count(*) AS n_rows, count(*) - count(width_cm) AS n_null, count(DISTINCT width_cm) AS n_distinct FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS n_rows, count(*) - count(seller_id) AS n_null, count(DISTINCT seller_id) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'zip_prefix' AS column_name, count(*) AS n_rows, count(*) - count(zip_prefix) AS n_null, count(DISTINCT zip_prefix) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) - count(city) AS n_null, count(DISTINCT city) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'state' AS column_name, count(*) AS n_rows, count(*) - count(state) AS n_null, count(DISTINCT state) AS n_distinct FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'zip_prefix' AS column_name, count(*) AS n_rows, count(*) - count(zip_prefix) AS n_null, count(DISTINCT zip_prefix) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'lat' AS column_name, count(*) AS n_rows, count(*) - count(lat) AS n_null, count(DISTINCT lat) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'lng' AS column_name, count(*) AS n_rows, count(*) - count(lng) AS n_null, count(DISTINCT lng) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) - count(city) AS n_null, count(DISTINCT city) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'state' AS column_name, count(*) AS n_rows, count(*) - count(state) AS n_null, count(DISTINCT state) AS n_distinct FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_null, count(DISTINCT category) AS n_distinct FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'category_en' AS column_name, count(*) AS n_rows, count(*) - count(category_en) AS n_null, count(DISTINCT category_en) AS n_distinct FROM category_names
