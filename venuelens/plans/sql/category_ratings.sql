-- Per category: businesses, their reviews and the mean rating.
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
), bridge AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT trim(business_id, ' ') AS business_id,
           trim(unnest(string_split(categories, ',')), ' ') AS category
    FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL)
  WHERE category <> ''
), per_cat AS (
  SELECT b.category, b.business_id, r.stars, r.review_id
  FROM bridge b LEFT JOIN dedup r ON b.business_id = r.business_id
)
SELECT category, count(DISTINCT business_id) AS businesses, count(review_id) AS reviews,
       avg(stars) AS mean_stars
FROM per_cat GROUP BY 1
