-- Friend entries naming no known member.
WITH edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
), mids AS (SELECT DISTINCT trim(user_id, ' ') AS id FROM members WHERE user_id IS NOT NULL)
SELECT src AS user_id, dst AS missing_friend FROM edges WHERE dst NOT IN (SELECT id FROM mids)
