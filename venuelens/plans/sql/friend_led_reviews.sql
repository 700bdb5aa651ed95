-- Members' first reviews of a business that came after a friend had reviewed it.
WITH dated AS (
  SELECT trim(user_id, ' ') AS user_id, trim(business_id, ' ') AS business_id,
         CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN try_cast(left(trim(date, ' '), 10) AS DATE) END AS day
  FROM reviews
), firsts AS (
  SELECT user_id, business_id, min(day) AS day FROM dated
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), listed AS (
  SELECT DISTINCT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
  FROM members
), edges AS (
  SELECT * FROM listed WHERE src <> dst AND dst NOT IN ('None', '')
)
SELECT u.user_id, u.business_id, u.day AS first_day, count(*) AS friends_before,
       CAST(u.day - min(f.day) AS INTEGER) AS days_after
FROM firsts u JOIN edges e ON e.src = u.user_id
JOIN firsts f ON f.user_id = e.dst AND f.business_id = u.business_id AND f.day < u.day
GROUP BY u.user_id, u.business_id, u.day
