-- Rows of each raw feed breaking each basic data rule.
WITH known AS (SELECT DISTINCT trim(business_id, ' ') AS business_id FROM businesses WHERE business_id IS NOT NULL), tipobj AS (
  SELECT line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line
              WHEN json_valid(replace(line, '''', '"')) AND json_type(replace(line, '''', '"')) = 'OBJECT'
              THEN replace(line, '''', '"') END AS j
  FROM tip_lines
), tipclean AS (
  SELECT trim(json_extract_string(j, '$.business_id'), ' ') AS business_id,
         json_extract_string(j, '$.business_id') AS raw_business_id,
         CASE WHEN json_type(j, '$.compliment_count') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.compliment_count') AS BIGINT) END AS compliment_count,
         trim(json_extract_string(j, '$.date'), ' ') AS date,
         json_extract_string(j, '$.text') AS text,
         trim(json_extract_string(j, '$.user_id'), ' ') AS user_id,
         j IS NULL AS bad_json
  FROM tipobj
),
items AS (
  SELECT c.business_id, c.date, list_bool_or(list_transform(string_split(c.date, ','),
         lambda x: (trim(x, ' ') IS NOT NULL AND NOT (regexp_full_match(trim(trim(x, ' '), ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_strptime(substr(trim(trim(x, ' '), ' '), 1, 10), '%Y-%m-%d') IS NOT NULL)))) AS bad
  FROM checkins c
)
SELECT 'business' AS feed, 'null_id' AS rule, count(*) FILTER (WHERE business_id IS NULL) AS bad_rows, count(*) AS total_rows FROM businesses
UNION ALL SELECT 'business', 'padded_id', count(*) FILTER (WHERE (business_id IS NOT NULL AND business_id <> trim(business_id, ' '))), count(*) FROM businesses
UNION ALL SELECT 'business', 'duplicate_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM businesses)), count(*) FROM businesses
UNION ALL SELECT 'review', 'null_id', count(*) FILTER (WHERE review_id IS NULL), count(*) FROM reviews
UNION ALL SELECT 'review', 'padded_id', count(*) FILTER (WHERE (review_id IS NOT NULL AND review_id <> trim(review_id, ' '))), count(*) FROM reviews
UNION ALL SELECT 'review', 'duplicate_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)), count(*) FROM reviews
UNION ALL SELECT 'review', 'bad_time', count(*) FILTER (WHERE (date IS NOT NULL AND NOT (regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_strptime(substr(trim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL))), count(*) FROM reviews
UNION ALL SELECT 'review', 'orphan_business', count(*) FILTER (WHERE (trim(business_id, ' ') IS NOT NULL AND trim(business_id, ' ') NOT IN (SELECT business_id FROM known))), count(*) FROM reviews
UNION ALL SELECT 'checkin', 'null_id', count(*) FILTER (WHERE business_id IS NULL), count(*) FROM checkins
UNION ALL SELECT 'checkin', 'padded_id', count(*) FILTER (WHERE (business_id IS NOT NULL AND business_id <> trim(business_id, ' '))), count(*) FROM checkins
UNION ALL SELECT 'checkin', 'duplicate_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkins)), count(*) FROM checkins
UNION ALL SELECT 'checkin', 'bad_time', count(*) FILTER (WHERE coalesce(bad, false)), count(*) FROM items
UNION ALL SELECT 'checkin', 'orphan_business', count(*) FILTER (WHERE (trim(business_id, ' ') IS NOT NULL AND trim(business_id, ' ') NOT IN (SELECT business_id FROM known))), count(*) FROM checkins
UNION ALL SELECT 'user', 'null_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM members
UNION ALL SELECT 'user', 'padded_id', count(*) FILTER (WHERE (user_id IS NOT NULL AND user_id <> trim(user_id, ' '))), count(*) FROM members
UNION ALL SELECT 'user', 'duplicate_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)), count(*) FROM members
UNION ALL SELECT 'user', 'bad_time', count(*) FILTER (WHERE (member_since IS NOT NULL AND NOT (regexp_full_match(trim(member_since, ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_strptime(substr(trim(member_since, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL))), count(*) FROM members
UNION ALL SELECT 'tip', 'null_id', count(*) FILTER (WHERE business_id IS NULL), count(*) FROM tipclean
UNION ALL SELECT 'tip', 'padded_id', count(*) FILTER (WHERE (raw_business_id IS NOT NULL AND raw_business_id <> trim(raw_business_id, ' '))), count(*) FROM tipclean
UNION ALL SELECT 'tip', 'duplicate_row', count(*) - count(DISTINCT line), count(*) FROM tip_lines
UNION ALL SELECT 'tip', 'bad_time', count(*) FILTER (WHERE (date IS NOT NULL AND NOT (regexp_full_match(trim(date, ' '), '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_strptime(substr(trim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL))), count(*) FROM tipclean
UNION ALL SELECT 'tip', 'orphan_business', count(*) FILTER (WHERE (trim(business_id, ' ') IS NOT NULL AND trim(business_id, ' ') NOT IN (SELECT business_id FROM known))), count(*) FROM tipclean
UNION ALL SELECT 'tip', 'bad_json', count(*) FILTER (WHERE bad_json), count(*) FROM tipclean
