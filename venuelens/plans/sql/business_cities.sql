-- Distinct cleaned city values of businesses (null becomes '0').
SELECT DISTINCT coalesce(trim(city, ' '), '0') AS city FROM businesses
