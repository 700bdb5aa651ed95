-- Reviews, tips and check-ins per business id across the activity feeds.
-- Tip lines in single-quoted form are not JSON to DuckDB, so they are parsed by hand.
WITH clean AS (
  SELECT trim(business_id, ' ') AS business_id, cool, trim(date, ' ') AS date, funny,
         trim(review_id, ' ') AS review_id, stars, text, useful, trim(user_id, ' ') AS user_id
  FROM reviews
), dedup AS (
  SELECT review_id, business_id, user_id, stars, useful, funny, cool, text, date
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY useful DESC, funny DESC, cool DESC, business_id DESC NULLS LAST,
                                              user_id DESC NULLS LAST, stars DESC NULLS LAST,
                                              date DESC NULLS LAST, text DESC NULLS LAST) AS rn
        FROM clean WHERE review_id IS NOT NULL)
  WHERE rn = 1
), events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), tipobj AS (
  SELECT line,
         CASE WHEN json_valid(line) THEN line
              WHEN json_valid(replace(line, '''', '"')) THEN replace(line, '''', '"') END AS j
  FROM tip_lines WHERE trim(line) <> ''
), tips AS (
  SELECT trim(json_extract_string(j, '$.business_id'), ' ') AS business_id FROM tipobj
), ids AS (
  SELECT business_id, 1 AS r, 0 AS t, 0 AS c FROM dedup
  UNION ALL SELECT business_id, 0, 1, 0 FROM tips
  UNION ALL SELECT business_id, 0, 0, 1 FROM events
)
SELECT business_id, CAST(sum(r) AS BIGINT) AS reviews, CAST(sum(t) AS BIGINT) AS tips,
       CAST(sum(c) AS BIGINT) AS checkins
FROM ids WHERE business_id IS NOT NULL GROUP BY 1
