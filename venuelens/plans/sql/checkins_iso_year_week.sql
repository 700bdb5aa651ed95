-- Check-ins per business, ISO year and ISO week.
WITH events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), dated AS (SELECT business_id, CASE WHEN regexp_full_match(substr(d, 1, 10), '\d{4}-\d{2}-\d{2}')
                   AND (length(d) = 10 OR substr(d, 11, 1) IN (' ', 'T'))
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM events)
SELECT business_id, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       count(*) AS count
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2, 3
