-- Days from a member joining to their first validly dated review.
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
), joined AS (
  SELECT user_id, CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS joined_day FROM mem
), firsts AS (
  SELECT user_id, min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END) AS first_review_day FROM dedup GROUP BY 1
)
SELECT f.user_id, j.joined_day, f.first_review_day,
       CAST(datediff('day', j.joined_day, f.first_review_day) AS INTEGER) AS delay_days
FROM firsts f JOIN joined j ON f.user_id = j.user_id
WHERE j.joined_day IS NOT NULL AND f.first_review_day IS NOT NULL
