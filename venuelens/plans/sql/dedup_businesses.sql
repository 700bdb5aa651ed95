-- One current row per cleaned business id (largest review_count, then stars).
WITH biz AS (
  SELECT coalesce(trim(business_id, ' '), '0') AS business_id, review_count, stars,
         coalesce(trim(name, ' '), '0') AS name, coalesce(trim(city, ' '), '0') AS city,
         coalesce(trim(state, ' '), '0') AS state, coalesce(trim(address, ' '), '0') AS address,
         coalesce(trim(postal_code, ' '), '0') AS postal_code, is_open, latitude, longitude,
         coalesce(categories, '0') AS categories
  FROM businesses
), dbiz AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id
                                     ORDER BY review_count DESC, stars DESC, name DESC, city DESC,
                                              state DESC, address DESC, postal_code DESC,
                                              is_open DESC NULLS LAST, latitude DESC NULLS LAST,
                                              longitude DESC NULLS LAST, categories DESC) AS rn
        FROM biz WHERE business_id <> '0')
  WHERE rn = 1
)
SELECT business_id, review_count, stars, name, city, state, is_open FROM dbiz
