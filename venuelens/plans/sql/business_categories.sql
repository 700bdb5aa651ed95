-- Distinct trimmed category items; a missing list counts as '0'.
SELECT DISTINCT trim(unnest(string_split(coalesce(categories, '0'), ',')), ' ') AS categories
FROM businesses
