-- Customer dimension; the contact name is left empty.
SELECT customer_id, left(company_name, 40) AS company_name, CAST(NULL AS VARCHAR) AS contact_name,
       left(contact_title, 30) AS contact_title, left(address, 60) AS address, left(city, 15) AS city,
       left(region, 15) AS region, left(postal_code, 10) AS postal_code, left(country, 15) AS country,
       left(phone, 24) AS phone, left(fax, 24) AS fax
FROM customers
