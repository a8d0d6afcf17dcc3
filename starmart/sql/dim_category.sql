-- Category dimension; names cut to their declared 15 characters.
SELECT CAST(category_id AS INTEGER) AS category_id, left(category_name, 15) AS category_name, description
FROM categories
