-- Reviews per business and Monday-starting week of the valid review date.
WITH dated AS (
  SELECT trim(business_id, ' ') AS business_id, CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(try_strptime(substr(trim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM reviews
)
SELECT business_id, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS reviews
FROM dated WHERE business_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
