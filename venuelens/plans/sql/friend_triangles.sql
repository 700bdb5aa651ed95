-- Triangles through each vertex of the undirected friend graph.
WITH edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
), und AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges
), tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z
  FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b
  JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b
), corners AS (
  SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri
), verts AS (
  SELECT a AS id FROM und UNION SELECT b FROM und
)
SELECT v.id AS user_id, count(c.id) AS triangles
FROM verts v LEFT JOIN corners c ON v.id = c.id GROUP BY 1
