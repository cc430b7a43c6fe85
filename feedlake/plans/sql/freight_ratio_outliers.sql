SELECT order_id, line_no, product_id, seller_id, price, freight_value, freight_value / price AS ratio
FROM (SELECT DISTINCT * FROM order_lines)
WHERE price > 0 AND freight_value IS NOT NULL AND freight_value / price > 2
