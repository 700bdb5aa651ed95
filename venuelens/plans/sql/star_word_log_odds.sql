-- Smoothed log-odds of tokens in five-star versus one-star reviews.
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
  SELECT stars, trim(unnest(string_split(lower(text), ' ')), ' ') AS word
  FROM dedup WHERE text IS NOT NULL AND stars IN (5.0, 1.0)
), counts AS (
  SELECT word, CAST(count(*) FILTER (WHERE stars = 5.0) AS BIGINT) AS c,
         CAST(count(*) FILTER (WHERE stars = 1.0) AS BIGINT) AS o
  FROM toks WHERE word <> '' GROUP BY 1
), totals AS (
  SELECT sum(c) AS ct, sum(o) AS ot, count(*) AS v FROM counts
)
SELECT word, c AS five_count, o AS one_count,
       ln((c + 1) / (ct + v)) - ln((o + 1) / (ot + v)) AS log_odds
FROM counts, totals WHERE c + o >= 5
