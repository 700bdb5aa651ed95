-- Current businesses open on Saturday at 22:00.
WITH days AS (
  SELECT DISTINCT business_id, h.weekday AS weekday, h.text AS text FROM (
    SELECT trim(business_id, ' ') AS business_id, unnest([
    {'weekday': 'Monday', 'text': hours.Monday},
    {'weekday': 'Tuesday', 'text': hours.Tuesday},
    {'weekday': 'Wednesday', 'text': hours.Wednesday},
    {'weekday': 'Thursday', 'text': hours.Thursday},
    {'weekday': 'Friday', 'text': hours.Friday},
    {'weekday': 'Saturday', 'text': hours.Saturday},
    {'weekday': 'Sunday', 'text': hours.Sunday}
    ]) AS h
    FROM businesses WHERE business_id IS NOT NULL)
  WHERE regexp_full_match(h.text, '(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})')
), parts AS (
  SELECT business_id, weekday,
         CAST(regexp_extract(text, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS h1,
         CAST(regexp_extract(text, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS m1,
         CAST(regexp_extract(text, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) AS h2,
         CAST(regexp_extract(text, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) AS INTEGER) AS m2
  FROM days
), parsed AS (
  SELECT business_id, weekday, h1 * 60 + m1 AS open_minute, h2 * 60 + m2 AS close_minute,
         h2 * 60 + m2 <= h1 * 60 + m1 AS overnight
  FROM parts WHERE h1 <= 23 AND m1 <= 59 AND h2 <= 23 AND m2 <= 59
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
), open_ids AS (
  SELECT DISTINCT business_id FROM parsed
  WHERE (weekday = 'Saturday' AND ((open_minute <= 1320 AND 1320 < close_minute)
                                   OR (overnight AND 1320 >= open_minute)))
     OR (weekday = 'Friday' AND overnight AND 1320 < close_minute)
)
SELECT d.business_id, d.is_open FROM dbiz d WHERE d.business_id IN (SELECT business_id FROM open_ids)
