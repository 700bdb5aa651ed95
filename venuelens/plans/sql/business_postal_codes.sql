-- Distinct cleaned postal_code values of businesses (null becomes '0').
SELECT DISTINCT coalesce(trim(postal_code, ' '), '0') AS postal_code FROM businesses
