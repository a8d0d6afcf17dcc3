-- Employee dimension.
SELECT CAST(employee_id AS INTEGER) AS employee_id, left(last_name, 20) AS last_name,
       left(first_name, 10) AS first_name, left(title, 30) AS title, left(city, 15) AS city,
       left(country, 15) AS country
FROM employees
