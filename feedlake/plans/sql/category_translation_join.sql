SELECT p.product_id, p.category, c.category_en, c.category_en IS NOT NULL AS translated
FROM products p LEFT JOIN category_names c ON c.category = p.category
