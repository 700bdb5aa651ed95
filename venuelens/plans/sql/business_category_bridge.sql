-- Distinct (business, category) pairs with empty items dropped.
WITH bridge AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT trim(business_id, ' ') AS business_id,
           trim(unnest(string_split(categories, ',')), ' ') AS category
    FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL)
  WHERE category <> ''
)
SELECT business_id, category FROM bridge
