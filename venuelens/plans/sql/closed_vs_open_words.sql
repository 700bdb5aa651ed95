-- Smoothed log-odds of tokens in reviews of closed versus open businesses.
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
), biz AS (
  SELECT coalesce(trim(business_id, ' '), '0') AS business_id, review_count, stars,
         coalesce(trim(name, ' '), '0') AS name, coalesce(trim(city, ' '), '0') AS city,
         coalesce(trim(state, ' '), '0') AS state, coalesce(trim(address, ' '), '0') AS address,
         coalesce(trim(postal_code, ' '), '0') AS postal_code, is_open, latitude, longitude,
         coalesce(categories, '0') AS categories
  FROM businesses
), dbiz AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id
                                     ORDER BY review_count DESC, stars DESC, name DESC, city DESC,
                                              state DESC, address DESC, postal_code DESC,
                                              is_open DESC NULLS LAST, latitude DESC NULLS LAST,
                                              longitude DESC NULLS LAST, categories DESC) AS rn
        FROM biz WHERE business_id <> '0')
  WHERE rn = 1
), toks AS (
  SELECT r.business_id, trim(unnest(string_split(lower(r.text), ' ')), ' ') AS word
  FROM dedup r WHERE r.text IS NOT NULL
), sided AS (
  SELECT t.word, b.is_open FROM toks t JOIN dbiz b ON t.business_id = b.business_id
  WHERE b.is_open IN (0, 1) AND t.word <> ''
), counts AS (
  SELECT word, CAST(count(*) FILTER (WHERE is_open = 0) AS BIGINT) AS c,
         CAST(count(*) FILTER (WHERE is_open = 1) AS BIGINT) AS o
  FROM sided GROUP BY 1
), totals AS (
  SELECT sum(c) AS ct, sum(o) AS ot, count(*) AS v FROM counts
)
SELECT word, c AS closed_count, o AS open_count,
       ln((c + 1) / (ct + v)) - ln((o + 1) / (ot + v)) AS log_odds
FROM counts, totals WHERE c + o >= 5
