-- Ten most reviewed current businesses per place.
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
), biz AS (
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
), rows_ AS (
  SELECT regexp_replace(state, '^\s+|\s+$', '', 'g') AS state, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
         trim(business_id, ' ') AS business_id
  FROM businesses WHERE city IS NOT NULL AND state IS NOT NULL
), spell AS (
  SELECT state, lower(city) AS city_key, city, count(DISTINCT business_id) AS n
  FROM rows_ GROUP BY 1, 2, 3
), best AS (
  SELECT state, city_key, city FROM (
    SELECT *, row_number() OVER (PARTITION BY state, city_key ORDER BY n DESC, city ASC) AS rn
    FROM spell) WHERE rn = 1
), places AS (
  SELECT b.state, b.city, b.city_key, c.business_count
  FROM best b JOIN (SELECT state, lower(city) AS city_key, count(DISTINCT business_id) AS business_count
                    FROM rows_ GROUP BY 1, 2) c
  ON b.state = c.state AND b.city_key = c.city_key
), counts AS (
  SELECT business_id, count(*) AS n FROM dedup GROUP BY 1
), ranked AS (
  SELECT p.state, p.city, d.business_id, coalesce(c.n, 0) AS reviews,
         row_number() OVER (PARTITION BY p.state, p.city
                            ORDER BY coalesce(c.n, 0) DESC, d.business_id ASC) AS rank
  FROM dbiz d
  JOIN places p ON regexp_replace(d.state, '^\s+|\s+$', '', 'g') = p.state AND lower(regexp_replace(d.city, '^\s+|\s+$', '', 'g')) = p.city_key
  LEFT JOIN counts c ON d.business_id = c.business_id
)
SELECT state, city, CAST(rank AS INTEGER) AS rank, business_id, reviews FROM ranked WHERE rank <= 10
