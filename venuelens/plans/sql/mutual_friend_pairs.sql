-- Friendships listed in both directions.
WITH edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
)
SELECT e.src AS user_a, e.dst AS user_b
FROM edges e JOIN edges r ON e.src = r.dst AND e.dst = r.src
WHERE e.src < e.dst
