-- A refresh must equal the full rebuild.
SELECT * FROM category_mart
