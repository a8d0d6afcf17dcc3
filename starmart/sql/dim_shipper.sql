-- Shipper dimension.
SELECT CAST(shipper_id AS INTEGER) AS shipper_id, left(company_name, 40) AS company_name, left(phone, 24) AS phone
FROM shippers
