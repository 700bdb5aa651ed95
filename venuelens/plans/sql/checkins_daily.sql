-- Check-ins per business and day, joined to cleaned businesses and rounded review means.
WITH events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), dated AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS valid_day,
         CASE WHEN regexp_full_match(substr(d, 1, 10), '\d{4}-\d{2}-\d{2}')
                   AND (length(d) = 10 OR substr(d, 11, 1) IN (' ', 'T'))
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS lead_day
  FROM events
), counts AS (
  SELECT strftime(valid_day, '%Y-%m-%d') AS day, business_id, count(*) AS count FROM dated GROUP BY 1, 2
), business AS (
  SELECT coalesce(trim(business_id, ' '), '0') AS business_id,
         coalesce(trim(name, ' '), '0') AS name, coalesce(trim(city, ' '), '0') AS city,
         coalesce(trim(address, ' '), '0') AS address, stars
  FROM businesses
), means AS (
  SELECT trim(business_id, ' ') AS business_id, round(avg(stars)) AS avg_stars
  FROM reviews GROUP BY 1
)
SELECT c.day, c.business_id, c.count, b.name, b.city, b.address, b.stars, m.avg_stars
FROM counts c JOIN business b ON c.business_id = b.business_id
JOIN means m ON c.business_id = m.business_id
