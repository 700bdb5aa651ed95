-- Out-degree, in-degree and mutual friendships per vertex.
WITH edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
), mutual AS (
  SELECT e.src FROM edges e JOIN edges r ON e.src = r.dst AND e.dst = r.src
), tagged AS (
  SELECT src AS user_id, 1 AS o, 0 AS i, 0 AS m FROM edges
  UNION ALL SELECT dst, 0, 1, 0 FROM edges
  UNION ALL SELECT src, 0, 0, 1 FROM mutual
)
SELECT user_id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree,
       CAST(sum(m) AS BIGINT) AS mutual
FROM tagged GROUP BY 1
