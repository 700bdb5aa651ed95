-- Review rows per business paired with every cleaned business row of that id.
WITH counts AS (
  SELECT trim(business_id, ' ') AS business_id, count(*) AS review_count
  FROM reviews GROUP BY 1
), business AS (
  SELECT coalesce(trim(business_id, ' '), '0') AS business_id,
         coalesce(trim(name, ' '), '0') AS business_name, is_open
  FROM businesses
)
SELECT c.business_id, c.review_count, b.business_name, b.is_open
FROM counts c JOIN business b ON c.business_id = b.business_id
