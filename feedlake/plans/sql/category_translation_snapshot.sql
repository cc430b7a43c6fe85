SELECT * FROM category_names
