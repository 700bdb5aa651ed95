-- Connected components of the undirected friend graph, labelled by their smallest id.
WITH RECURSIVE edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT trim(user_id, ' ') AS src, trim(unnest(string_split(friends, ',')), ' ') AS dst
    FROM members)
  WHERE src IS NOT NULL AND dst NOT IN ('None', '') AND src <> dst
), mids AS (SELECT DISTINCT trim(user_id, ' ') AS id FROM members WHERE user_id IS NOT NULL), verts AS (
  SELECT id FROM mids UNION SELECT src FROM edges UNION SELECT dst FROM edges
), adj AS (
  SELECT src AS u, dst AS v FROM edges UNION SELECT dst, src FROM edges
), reach(id, r) USING KEY (id, r) AS (
  SELECT id, id FROM verts
  UNION
  SELECT reach.id, adj.v FROM reach JOIN adj ON reach.r = adj.u
), comp AS (
  SELECT id, min(r) AS component FROM reach GROUP BY 1
)
SELECT id AS user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
