-- Reviews per member join-year cohort and review year.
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
), mem AS (
  SELECT trim(user_id, ' ') AS user_id, any_value(review_count) AS review_count,
         any_value(trim(member_since, ' ')) AS member_since
  FROM members GROUP BY 1
), cohorts AS (
  SELECT user_id, year(CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END) AS cohort_year FROM mem
  WHERE CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL
), rv AS (
  SELECT user_id, year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END) AS review_year FROM dedup WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL
)
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(r.review_year AS INTEGER) AS review_year,
       count(DISTINCT r.user_id) AS members, count(*) AS reviews
FROM rv r JOIN cohorts c ON r.user_id = c.user_id GROUP BY 1, 2
