-- Twenty most frequent cleaned tokens per business.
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
), toks AS (
  SELECT business_id, regexp_replace(trim(unnest(string_split(lower(text), ' ')), ' '), '^[.,!?:;)("'']+|[.,!?:;)("'']+$', '', 'g') AS word
  FROM dedup WHERE business_id IS NOT NULL AND text IS NOT NULL
), counts AS (
  SELECT business_id, word, count(*) AS word_count FROM toks WHERE word <> '' GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY word_count DESC, word ASC) AS rank
  FROM counts
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, word, word_count FROM ranked WHERE rank <= 20
