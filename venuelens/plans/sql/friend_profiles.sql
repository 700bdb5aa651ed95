-- Each edge to a known member with the friend's fans, review count and mean stars.
WITH edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
), prof AS (
  SELECT trim(user_id, ' ') AS id, any_value(fans) AS fans, any_value(review_count) AS review_count,
         any_value(average_stars) AS average_stars
  FROM members GROUP BY 1
)
SELECT e.src AS user_id, e.dst AS friend_id, p.fans, p.review_count, p.average_stars
FROM edges e JOIN prof p ON e.dst = p.id
