-- Check-ins per business and valid day.
WITH events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
)
SELECT business_id, strftime(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y-%m-%d') AS day, count(*) AS checkins
FROM events WHERE CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
