-- Mean of the ratings written up to each check-in, by comparing every check-in with every
-- rating of its business.
WITH item AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS checkin_time
  FROM checkins
), checkin AS (
  SELECT business_id, checkin_time, count(*) AS checkins FROM item
  WHERE regexp_full_match(checkin_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND try_strptime(checkin_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL
), rating AS (
  SELECT trim(business_id, ' ') AS business_id, trim(date, ' ') AS written, stars FROM reviews
  WHERE stars IS NOT NULL AND business_id IS NOT NULL
    AND regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT c.business_id, c.checkin_time, any_value(c.checkins) AS checkins,
       count(r.stars) AS rated_reviews, avg(r.stars) AS mean_stars
FROM checkin c LEFT JOIN rating r ON r.business_id = c.business_id AND r.written <= c.checkin_time
GROUP BY c.business_id, c.checkin_time
