-- Monthly check-ins per distinct business with unrounded and rounded review means.
WITH clean AS (
  SELECT trim(business_id, ' ') AS business_id, cool, trim(date, ' ') AS date, funny,
         trim(review_id, ' ') AS review_id, stars, text, useful, trim(user_id, ' ') AS user_id
  FROM reviews
), events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), brows AS (
  SELECT trim(business_id, ' ') AS business_id, review_count, stars, trim(name, ' ') AS name,
         trim(city, ' ') AS city, trim(address, ' ') AS address
  FROM businesses WHERE business_id IS NOT NULL
), best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY review_count DESC, stars DESC, name DESC NULLS LAST,
                                          city DESC NULLS LAST, address DESC NULLS LAST) AS rn
    FROM brows) WHERE rn = 1
), counts AS (
  SELECT strftime(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END, '%Y-%m') AS month, business_id, count(*) AS count
  FROM events GROUP BY 1, 2
), means AS (
  SELECT business_id, avg(stars) AS mean_stars FROM clean GROUP BY 1
)
SELECT c.month, c.business_id, c.count, b.name, b.city, b.address, b.stars, m.mean_stars,
       round(m.mean_stars) AS avg_stars
FROM counts c JOIN best b ON c.business_id = b.business_id
LEFT JOIN means m ON c.business_id = m.business_id
