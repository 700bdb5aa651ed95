-- Daily check-ins per business with the trailing 28-day total.
WITH events AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), daily AS (
  SELECT business_id, CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS day, count(*) AS checkins
  FROM events WHERE CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
)
SELECT business_id, day, checkins,
       CAST(sum(checkins) OVER (PARTITION BY business_id ORDER BY day
            RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_28d
FROM daily
