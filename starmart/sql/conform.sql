-- The customers projected onto the customer dimension's columns, values unchanged.
SELECT customer_id, company_name, CAST(NULL AS VARCHAR) AS contact_name, contact_title, address, city,
       region, postal_code, country, phone, fax
FROM customers
