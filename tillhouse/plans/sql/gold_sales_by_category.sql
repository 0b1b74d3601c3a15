SELECT * FROM category_mart
