-- Per known member: reviews, mean rating, first and last valid review day.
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
), stats AS (
  SELECT user_id, count(*) AS reviews, avg(stars) AS mean_stars,
         min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END) AS first_day,
         max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END) AS last_day
  FROM dedup GROUP BY 1
)
SELECT s.user_id, s.reviews, s.mean_stars, s.first_day, s.last_day, m.review_count AS listed_count
FROM stats s JOIN mem m ON s.user_id = m.user_id
