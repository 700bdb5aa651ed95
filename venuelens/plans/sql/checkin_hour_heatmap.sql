-- Check-ins per business, ISO weekday and hour.
WITH events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
)
SELECT business_id, CAST(isodow(CAST(substr(d, 1, 10) AS DATE)) AS INTEGER) AS weekday,
       CAST(substr(d, 12, 2) AS INTEGER) AS hour, count(*) AS checkins
FROM events WHERE regexp_full_match(d, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND try_strptime(substr(d, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
