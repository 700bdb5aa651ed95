-- Days on which a business got three reviews or more within 24 hours, and five times as many
-- as on an average day of the 28 before.
WITH written AS (
  SELECT trim(business_id, ' ') AS business_id, trim(review_id, ' ') AS review_id,
         min(strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S')) AS t
  FROM reviews
  WHERE business_id IS NOT NULL AND review_id IS NOT NULL
    AND regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
), counted AS (
  SELECT business_id, t,
         count(*) OVER (PARTITION BY business_id ORDER BY t
                        RANGE BETWEEN INTERVAL '23 hours 59 minutes 59 seconds' PRECEDING AND CURRENT ROW) AS recent,
         count(*) OVER (PARTITION BY business_id ORDER BY t
                        RANGE BETWEEN INTERVAL '28 days 23 hours 59 minutes 59 seconds' PRECEDING
                                  AND INTERVAL '24 hours' PRECEDING) AS before
  FROM written
)
SELECT business_id, CAST(t AS DATE) AS day, max(recent) AS peak_reviews
FROM counted WHERE recent >= 3 AND recent >= 5 * before / 28.0
GROUP BY 1, 2
