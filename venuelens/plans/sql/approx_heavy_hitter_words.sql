-- Tokens making up at least 0.1% of all review tokens (exact counts).
WITH clean AS (
  SELECT trim(business_id, ' ') AS business_id, cool, trim(date, ' ') AS date, funny,
         trim(review_id, ' ') AS review_id, stars, text, useful, trim(user_id, ' ') AS user_id
  FROM reviews
), toks AS (
  SELECT regexp_replace(trim(unnest(string_split(lower(text), ' ')), ' '), '^[.,!?:;)("'']+|[.,!?:;)("'']+$', '', 'g') AS word
  FROM clean WHERE text IS NOT NULL
), counts AS (
  SELECT word, count(*) AS word_count FROM toks WHERE word <> '' GROUP BY 1
)
SELECT word, word_count FROM counts
WHERE word_count >= 0.001 * (SELECT sum(word_count) FROM counts)
