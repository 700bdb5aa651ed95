-- Distinct cleaned state values of businesses (null becomes '0').
SELECT DISTINCT coalesce(trim(state, ' '), '0') AS state FROM businesses
