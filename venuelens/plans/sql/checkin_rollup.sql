-- Check-ins of every place in every period, each level counted from the check-ins themselves.
WITH listed AS (
  SELECT trim(business_id, ' ') AS business_id, coalesce(trim(state, ' '), '0') AS state,
         coalesce(trim(city, ' '), '0') AS city
  FROM businesses WHERE trim(business_id, ' ') <> '0'
  QUALIFY row_number() OVER (PARTITION BY trim(business_id, ' ')
                             ORDER BY review_count DESC, stars DESC, coalesce(trim(state, ' '), '0') DESC,
                                      coalesce(trim(city, ' '), '0') DESC) = 1
), item AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS d
  FROM checkins
), event AS (
  SELECT business_id, state, city, substr(d, 1, 10) AS day
  FROM item JOIN listed USING (business_id)
  WHERE regexp_full_match(d, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND try_strptime(substr(d, 1, 10), '%Y-%m-%d') IS NOT NULL
), period AS (
  SELECT *, unnest([NULL, day[:4], day[:7], day]) AS period FROM event
)
SELECT 0 AS place_level, NULL AS state, NULL AS city, NULL AS business_id, period, count(*) AS checkins
FROM period GROUP BY period
UNION ALL
SELECT 1, state, NULL, NULL, period, count(*) FROM period GROUP BY period, state
UNION ALL
SELECT 2, state, city, NULL, period, count(*) FROM period GROUP BY period, state, city
UNION ALL
SELECT 3, state, city, business_id, period, count(*) FROM period GROUP BY period, state, city, business_id
