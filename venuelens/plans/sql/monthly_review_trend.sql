-- Reviews and mean rating per business and month with running totals.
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
), dated AS (
  SELECT business_id, strftime(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y-%m') AS month, stars
  FROM dedup WHERE business_id IS NOT NULL
), monthly AS (
  SELECT business_id, month, count(*) AS reviews, avg(stars) AS month_mean_stars,
         sum(stars) AS s, count(stars) AS k
  FROM dated WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT business_id, month, reviews, month_mean_stars,
       CAST(sum(reviews) OVER w AS BIGINT) AS cumulative_reviews,
       sum(s) OVER w / sum(k) OVER w AS cumulative_mean_stars
FROM monthly
WINDOW w AS (PARTITION BY business_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
