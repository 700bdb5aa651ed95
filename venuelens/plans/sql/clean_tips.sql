-- Parsed tip lines; single-quoted lines are read by swapping quote characters.
WITH tipobj AS (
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
  FROM tipobj WHERE regexp_matches(line, '[^\s]')
)
SELECT business_id, compliment_count, date, text, user_id FROM tipclean
