-- Facts of the review star schema with ids in place of keys: null where the key is 0.
WITH clean AS (
  SELECT trim(review_id, ' ') AS review_id, trim(business_id, ' ') AS business_id,
         trim(user_id, ' ') AS user_id, trim(date, ' ') AS date, stars, useful, funny, cool
  FROM reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(review_id, ' ')
                             ORDER BY useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
                                      trim(date, ' ') DESC NULLS LAST,
                                      trim(business_id, ' ') DESC NULLS LAST,
                                      trim(user_id, ' ') DESC NULLS LAST, stars DESC NULLS LAST) = 1
)
SELECT review_id,
       CASE WHEN business_id <> '0' AND business_id IN (SELECT trim(b.business_id, ' ') FROM businesses b
                                WHERE b.business_id IS NOT NULL) THEN business_id END AS business_id,
       CASE WHEN user_id IN (SELECT trim(m.user_id, ' ') FROM members m) THEN user_id END AS user_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(left(date, 10) AS DATE) END AS day,
       stars, useful, funny, cool
FROM clean
