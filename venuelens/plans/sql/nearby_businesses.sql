-- Pairs of current businesses within one great-circle kilometre (brute force).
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
), pts AS (
  SELECT business_id, latitude, longitude FROM dbiz WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM pts a JOIN pts b ON a.business_id < b.business_id
)
SELECT business_a, business_b, distance_km FROM pairs WHERE distance_km <= 1.0
